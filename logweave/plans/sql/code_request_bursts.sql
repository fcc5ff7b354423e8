WITH h AS (
  SELECT split_part(line, ' ', 1) AS client,
         regexp_extract(line, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):', 3) || CASE regexp_extract(line, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):', 2) WHEN 'Jan' THEN '01' WHEN 'Feb' THEN '02' WHEN 'Mar' THEN '03' WHEN 'Apr' THEN '04' WHEN 'May' THEN '05' WHEN 'Jun' THEN '06' WHEN 'Jul' THEN '07' WHEN 'Aug' THEN '08' WHEN 'Sep' THEN '09' WHEN 'Oct' THEN '10' WHEN 'Nov' THEN '11' WHEN 'Dec' THEN '12' END || regexp_extract(line, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):', 1) || regexp_extract(line, '\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):', 4) AS hour_id
  FROM access_lines WHERE site = 'portal' AND contains(line, 'account/code'))
SELECT client, hour_id, CAST(count(*) AS BIGINT) AS requests FROM h GROUP BY ALL HAVING count(*) > 20
