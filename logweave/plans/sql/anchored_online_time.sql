WITH de AS (
  SELECT line_id, received_at, line, regexp_extract(line, '\\"imei\\":\\"([A-Za-z0-9]+)\\"', 1) AS imei, regexp_extract(line, '"logid":"([0-9]+)",', 1) AS logid FROM onoff_lines
),
dev AS (
  SELECT line_id, received_at, line, imei,
         try_strptime(substr(logid, 1, 14), '%Y%m%d%H%M%S') AS event_time
  FROM de WHERE length(logid) >= 14
),
devents AS (SELECT * FROM dev WHERE event_time IS NOT NULL),
ev AS (SELECT * FROM devents WHERE contains(line, 'logid') AND contains(line, 'imei')),
sec AS (SELECT imei, CAST(epoch(event_time) AS BIGINT) AS t, count(*) AS n FROM ev GROUP BY imei, t),
arr AS (SELECT imei, list(struct_pack(t := t, n := n, l := 0::BIGINT, s := 0::BIGINT) ORDER BY t) AS xs FROM sec GROUP BY imei),
res AS (
  SELECT imei, list_reduce(list_prepend(struct_pack(t := xs[1].t, n := 0::BIGINT, l := 1::BIGINT, s := 1::BIGINT), xs),
    lambda acc, x: struct_pack(t := CASE WHEN x.t - acc.t >= 900 THEN x.t ELSE acc.t END, n := 0::BIGINT,
                               l := acc.l + CASE WHEN x.t - acc.t >= 900 THEN 1 ELSE 0 END,
                               s := acc.s + CASE WHEN x.t - acc.t >= 900 THEN x.t - acc.t ELSE (x.t - acc.t) * x.n END)) AS r
  FROM arr
)
SELECT imei, CAST(r.l AS BIGINT) AS logins, CAST(r.s AS BIGINT) AS total_seconds FROM res
