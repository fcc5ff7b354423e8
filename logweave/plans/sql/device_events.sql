WITH de AS (
  SELECT line_id, received_at, line, regexp_extract(line, '\\"imei\\":\\"([A-Za-z0-9]+)\\"', 1) AS imei, regexp_extract(line, '"logid":"([0-9]+)",', 1) AS logid FROM onoff_lines
),
dev AS (
  SELECT line_id, received_at, line, imei,
         try_strptime(substr(logid, 1, 14), '%Y%m%d%H%M%S') AS event_time
  FROM de WHERE length(logid) >= 14
),
devents AS (SELECT * FROM dev WHERE event_time IS NOT NULL)
SELECT line_id, imei, event_time FROM devents
