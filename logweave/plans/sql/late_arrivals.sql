WITH de AS (
  SELECT line_id, received_at, line, regexp_extract(line, '\\"imei\\":\\"([A-Za-z0-9]+)\\"', 1) AS imei, regexp_extract(line, '"logid":"([0-9]+)",', 1) AS logid FROM onoff_lines
),
dev AS (
  SELECT line_id, received_at, line, imei,
         try_strptime(substr(logid, 1, 14), '%Y%m%d%H%M%S') AS event_time
  FROM de WHERE length(logid) >= 14
),
devents AS (SELECT * FROM dev WHERE event_time IS NOT NULL),
x AS (SELECT strftime(event_time, '%Y%m%d') AS day_id,
             CAST(epoch(received_at) AS BIGINT) - CAST(epoch(event_time) AS BIGINT) AS delay FROM devents)
SELECT day_id, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_lines,
       CAST(max(delay) AS BIGINT) AS max_delay_seconds
FROM x GROUP BY day_id
