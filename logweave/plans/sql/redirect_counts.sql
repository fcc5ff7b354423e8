WITH rh AS (
  SELECT line_id, regexp_extract(line, '- (\d+.\d+.\d+.\d+) -', 1) AS ip,
         regexp_extract(line, 'GET /(.+) HTTP/1.1" 302', 1) AS types
  FROM access_lines WHERE site = 'short' AND contains(line, 'GET') AND contains(line, '302')
)
SELECT ip, types, CAST(count(*) AS BIGINT) AS count FROM rh GROUP BY ALL
