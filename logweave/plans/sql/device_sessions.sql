WITH de AS (
  SELECT line_id, received_at, line, regexp_extract(line, '\\"imei\\":\\"([A-Za-z0-9]+)\\"', 1) AS imei, regexp_extract(line, '"logid":"([0-9]+)",', 1) AS logid FROM onoff_lines
),
dev AS (
  SELECT line_id, received_at, line, imei,
         try_strptime(substr(logid, 1, 14), '%Y%m%d%H%M%S') AS event_time
  FROM de WHERE length(logid) >= 14
),
devents AS (SELECT * FROM dev WHERE event_time IS NOT NULL),
kept AS (
  SELECT * FROM devents
  WHERE contains(line, 'logid') AND contains(line, 'imei') AND NOT contains(line, '\"type\":\"3\"')
),
sec AS (
  SELECT imei, CAST(epoch(event_time) AS BIGINT) AS t, count(*) AS n FROM kept GROUP BY imei, t
),
nb AS (
  SELECT imei, t, n, lead(t) OVER (PARTITION BY imei ORDER BY t) AS nxt,
         lag(t) OVER (PARTITION BY imei ORDER BY t) AS prv
  FROM sec
),
st AS (SELECT *, CASE WHEN prv IS NULL OR t - prv >= 600 THEN 1 ELSE 0 END AS s FROM nb),
sid AS (SELECT *, sum(s) OVER (PARTITION BY imei ORDER BY t ROWS UNBOUNDED PRECEDING) AS k FROM st)
SELECT imei, make_timestamp(min(t) * 1000000) AS session_start, make_timestamp(max(t) * 1000000) AS session_end,
       CAST(sum(n) AS BIGINT) AS events, CAST(max(t) - min(t) AS BIGINT) AS online_seconds
FROM sid GROUP BY imei, k
