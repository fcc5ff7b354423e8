SELECT a.start_ip AS start_ip_a, a.start_ip AS start_ip_b, 'inverted' AS problem FROM ip_ranges a WHERE a.start_ip > a.end_ip
UNION ALL
SELECT a.start_ip, b.start_ip, 'overlap' FROM
  (SELECT *, row_number() OVER () AS rid FROM ip_ranges WHERE start_ip <= end_ip) a,
  (SELECT *, row_number() OVER () AS rid FROM ip_ranges WHERE start_ip <= end_ip) b
WHERE (a.start_ip < b.start_ip OR (a.start_ip = b.start_ip AND a.rid < b.rid)) AND b.start_ip <= a.end_ip
