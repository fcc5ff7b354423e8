SELECT CAST(count(*) AS BIGINT) AS pv,
       CAST(count(DISTINCT regexp_extract(line, '- (\d+\.\d+\.\d+\.\d+) - -', 1)) AS BIGINT) AS uv
FROM access_lines WHERE site = 'short'
