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
sec AS (SELECT imei, strftime(event_time, '%Y%m%d') AS day_id, CAST(epoch(event_time) AS BIGINT) AS t, count(*) AS n FROM kept GROUP BY ALL),
nb AS (SELECT *, lead(t) OVER (PARTITION BY imei, day_id ORDER BY t) AS nxt FROM sec)
SELECT imei, day_id, CAST(sum(n) AS BIGINT) AS events,
       CAST(1 + count(*) FILTER (WHERE nxt - t >= 600) AS BIGINT) AS logins,
       CAST(coalesce(sum(CASE WHEN nxt - t < 600 THEN nxt - t ELSE 0 END), 0) AS BIGINT) AS online_seconds
FROM nb GROUP BY imei, day_id
