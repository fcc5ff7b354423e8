WITH c0 AS (
  SELECT line_id, regexp_extract(line, '- (\d+\.\d+\.\d+\.\d+) - -', 1) AS ip
  FROM access_lines WHERE site = 'short' AND contains(line, 'GET /0') AND contains(line, '302')
)
SELECT ip, CAST(count(*) AS BIGINT) AS cnts, CAST(row_number() OVER (ORDER BY count(*) DESC, ip) AS INTEGER) AS rank
FROM c0 GROUP BY ip
