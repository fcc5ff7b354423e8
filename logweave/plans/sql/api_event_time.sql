WITH af AS (
  SELECT line_id, line,
  CASE WHEN contains(line, '"logid":"') THEN regexp_extract(line, '"logid":"([^"]*)', 1)
         WHEN contains(line, '\"logid\":\"') THEN regexp_extract(line, '\\"logid\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nologid' END AS logid,
  CASE WHEN contains(line, '"requesttime":"') THEN regexp_extract(line, '"requesttime":"([^"]*)', 1)
         WHEN contains(line, '\"requesttime\":\"') THEN regexp_extract(line, '\\"requesttime\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequesttime' END AS requesttime,
  CASE WHEN contains(line, '"requesttype":"') THEN regexp_extract(line, '"requesttype":"([^"]*)', 1)
         WHEN contains(line, '\"requesttype\":\"') THEN regexp_extract(line, '\\"requesttype\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequesttype' END AS requesttype,
  CASE WHEN contains(line, '"requestip":"') THEN regexp_extract(line, '"requestip":"([^"]*)', 1)
         WHEN contains(line, '\"requestip\":\"') THEN regexp_extract(line, '\\"requestip\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequestip' END AS requestip,
  CASE WHEN contains(line, '"responsecode":"') THEN regexp_extract(line, '"responsecode":"([^"]*)', 1)
         WHEN contains(line, '\"responsecode\":\"') THEN regexp_extract(line, '\\"responsecode\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noresponsecode' END AS responsecode,
  CASE WHEN contains(line, '"imei":"') THEN regexp_extract(line, '"imei":"([^"]*)', 1)
         WHEN contains(line, '\"imei\":\"') THEN regexp_extract(line, '\\"imei\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noimei' END AS imei,
  CASE WHEN contains(line, '"ashwid":"') THEN regexp_extract(line, '"ashwid":"([^"]*)', 1)
         WHEN contains(line, '\"ashwid\":\"') THEN regexp_extract(line, '\\"ashwid\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noashwid' END AS ashwid,
  CASE WHEN contains(line, '"client_mark_id":"') THEN regexp_extract(line, '"client_mark_id":"([^"]*)', 1)
         WHEN contains(line, '\"client_mark_id\":\"') THEN regexp_extract(line, '\\"client_mark_id\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noclient_mark_id' END AS client_mark_id,
  CASE WHEN contains(line, '"channelno":"') THEN regexp_extract(line, '"channelno":"([^"]*)', 1)
         WHEN contains(line, '\"channelno\":\"') THEN regexp_extract(line, '\\"channelno\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nochannelno' END AS channelno,
  CASE WHEN contains(line, '"id":"') THEN regexp_extract(line, '"id":"([^"]*)', 1)
         WHEN contains(line, '\"id\":\"') THEN regexp_extract(line, '\\"id\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noid' END AS id,
  CASE WHEN contains(line, '"subjectNum":"') THEN regexp_extract(line, '"subjectNum":"([^"]*)', 1)
         WHEN contains(line, '\"subjectNum\":\"') THEN regexp_extract(line, '\\"subjectNum\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nosubjectNum' END AS subjectnum,
  CASE WHEN contains(line, '"queryNum":"') THEN regexp_extract(line, '"queryNum":"([^"]*)', 1)
         WHEN contains(line, '\"queryNum\":\"') THEN regexp_extract(line, '\\"queryNum\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noqueryNum' END AS querynum,
  CASE WHEN contains(line, '"imsi":"') THEN regexp_extract(line, '"imsi":"([^"]*)', 1)
         WHEN contains(line, '\"imsi\":\"') THEN regexp_extract(line, '\\"imsi\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noimsi' END AS imsi
  FROM api_lines
),
apt0 AS (
  SELECT *, CASE WHEN length(logid) > 9 THEN logid
                 WHEN logid = 'nologid' AND requesttime <> 'norequesttime' THEN translate(requesttime, '-: ', '')
                 WHEN starts_with(line, '20') THEN translate(line, '-: ', '') END AS tt
  FROM af
),
apt AS (
  SELECT *, CASE WHEN length(tt) >= 14 THEN substr(tt, 1, 8) END AS day_id,
            CASE WHEN length(tt) >= 14 THEN substr(tt, 9, 2) END AS hour_id,
            CASE WHEN length(tt) >= 14 THEN substr(tt, 11, 2) END AS min_id,
            CASE WHEN length(tt) >= 14 THEN substr(tt, 13, 2) END AS sec_id
  FROM apt0
)
SELECT line_id, day_id, hour_id, min_id, sec_id FROM apt WHERE day_id IS NOT NULL
