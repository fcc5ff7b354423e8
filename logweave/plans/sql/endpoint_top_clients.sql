WITH c AS (
  SELECT split_part(line, ' ', 1) AS client, count(*) AS cnts FROM access_lines
  WHERE site = 'portal' AND contains(line, 'account/code') GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY cnts DESC, client) AS INTEGER) AS rank, client, CAST(cnts AS BIGINT) AS cnts
FROM c QUALIFY rank <= 100
