WITH de AS (
  SELECT line_id, received_at, line, regexp_extract(line, '\\"imei\\":\\"([A-Za-z0-9]+)\\"', 1) AS imei, regexp_extract(line, '"logid":"([0-9]+)",', 1) AS logid FROM onoff_lines
),
dev AS (
  SELECT line_id, received_at, line, imei,
         try_strptime(substr(logid, 1, 14), '%Y%m%d%H%M%S') AS event_time
  FROM de WHERE length(logid) >= 14
),
devents AS (SELECT * FROM dev WHERE event_time IS NOT NULL),
dd AS (SELECT DISTINCT imei, CAST(event_time AS DATE) AS d FROM devents WHERE imei <> ''),
f AS (SELECT imei, min(d) AS fd FROM dd GROUP BY imei),
sz AS (SELECT fd, count(*) AS cohort_size FROM f GROUP BY fd)
SELECT strftime(f.fd, '%Y%m%d') AS cohort_day, CAST(dd.d - f.fd AS INTEGER) AS day_offset,
       CAST(any_value(sz.cohort_size) AS BIGINT) AS cohort_size, CAST(count(*) AS BIGINT) AS retained
FROM dd JOIN f USING (imei) JOIN sz ON sz.fd = f.fd GROUP BY f.fd, dd.d
