WITH loc AS (
  SELECT start_ip, end_ip,
         string_split(regexp_replace(regexp_replace(location, '^[ \t]+|[ \t]+$', '', 'g'), '\|+$', ''), '|') AS f
  FROM ip_ranges
),
names AS (
  SELECT start_ip, end_ip, len(f) = 11 AS ok, substr(f[3], 1, 2) AS pkey,
         CASE WHEN f[3] IN ('澳门','台湾','香港','海南','天津','北京','重庆') THEN f[3]
              WHEN f[5] IN ('济源','仙桃','潜江','天门','神农架','阿拉尔','石河子') THEN f[5]
              WHEN f[4] = '' THEN f[3] ELSE f[4] END AS ckey
  FROM loc
),
cities AS (SELECT name, arg_max(code, entry_no) AS code FROM city_codes GROUP BY name),
geo AS (
  SELECT n.start_ip, n.end_ip,
         CASE WHEN n.ok THEN coalesce(p.code, '000000') ELSE '000000' END AS province_code,
         CASE WHEN n.ok THEN coalesce(c.code, '000000') ELSE '000000' END AS city_code
  FROM names n LEFT JOIN province_codes p ON p.name = n.pkey LEFT JOIN cities c ON c.name = n.ckey
)
SELECT start_ip, end_ip, province_code, city_code FROM geo
