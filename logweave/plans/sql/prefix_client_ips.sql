SELECT line_id, translate(CASE WHEN contains(line, '- -') THEN substr(line, 1, strpos(line, '- -') - 1) ELSE line END, ' -', '') AS client
FROM access_lines WHERE site = 'short'
