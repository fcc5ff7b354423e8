WITH sr AS (
  SELECT line_id,
  CASE WHEN contains(line, '"mobileNO":"') THEN regexp_extract(line, '"mobileNO":"([^"]*)', 1)
         WHEN contains(line, '\"mobileNO\":\"') THEN regexp_extract(line, '\\"mobileNO\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nomobileNO' END AS mphone,
  CASE WHEN contains(line, '"start":"') THEN regexp_extract(line, '"start":"([^"]*)', 1)
         WHEN contains(line, '\"start\":\"') THEN regexp_extract(line, '\\"start\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nostart' END AS start,
  CASE WHEN contains(line, '"resultCount":"') THEN regexp_extract(line, '"resultCount":"([^"]*)', 1)
         WHEN contains(line, '\"resultCount\":\"') THEN regexp_extract(line, '\\"resultCount\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noresultCount' END AS resultcount,
  CASE WHEN contains(line, '"phoneVersion":"') THEN regexp_extract(line, '"phoneVersion":"([^"]*)', 1)
         WHEN contains(line, '\"phoneVersion\":\"') THEN regexp_extract(line, '\\"phoneVersion\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nophoneVersion' END AS phonev,
  CASE WHEN contains(line, '"imei":"') THEN regexp_extract(line, '"imei":"([^"]*)', 1)
         WHEN contains(line, '\"imei\":\"') THEN regexp_extract(line, '\\"imei\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noimei' END AS imei,
  CASE WHEN contains(line, '"poiX":"') THEN regexp_extract(line, '"poiX":"([^"]*)', 1)
         WHEN contains(line, '\"poiX\":\"') THEN regexp_extract(line, '\\"poiX\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nopoiX' END AS px,
  CASE WHEN contains(line, '"poiY":"') THEN regexp_extract(line, '"poiY":"([^"]*)', 1)
         WHEN contains(line, '\"poiY\":\"') THEN regexp_extract(line, '\\"poiY\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nopoiY' END AS py,
  CASE WHEN contains(line, '"imsi":"') THEN regexp_extract(line, '"imsi":"([^"]*)', 1)
         WHEN contains(line, '\"imsi\":\"') THEN regexp_extract(line, '\\"imsi\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noimsi' END AS imsi,
  CASE WHEN contains(line, '"code":"') THEN regexp_extract(line, '"code":"([^"]*)', 1)
         WHEN contains(line, '\"code\":\"') THEN regexp_extract(line, '\\"code\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nocode' END AS code,
  CASE WHEN contains(line, '"cityCode":"') THEN regexp_extract(line, '"cityCode":"([^"]*)', 1)
         WHEN contains(line, '\"cityCode\":\"') THEN regexp_extract(line, '\\"cityCode\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nocityCode' END AS ccode,
  CASE WHEN contains(line, '"channelno":"') THEN regexp_extract(line, '"channelno":"([^"]*)', 1)
         WHEN contains(line, '\"channelno\":\"') THEN regexp_extract(line, '\\"channelno\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'nochannelno' END AS chlno,
  CASE WHEN contains(line, '"requestip":"') THEN regexp_extract(line, '"requestip":"([^"]*)', 1)
         WHEN contains(line, '\"requestip\":\"') THEN regexp_extract(line, '\\"requestip\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequestip' END AS ip,
  CASE WHEN contains(line, '"requesttime":"') THEN regexp_extract(line, '"requesttime":"([^"]*)', 1)
         WHEN contains(line, '\"requesttime\":\"') THEN regexp_extract(line, '\\"requesttime\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequesttime' END AS reqtime,
  CASE WHEN contains(line, '"requesttype":"') THEN regexp_extract(line, '"requesttype":"([^"]*)', 1)
         WHEN contains(line, '\"requesttype\":\"') THEN regexp_extract(line, '\\"requesttype\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'norequesttype' END AS reqtype,
  CASE WHEN contains(line, '"responsecode":"') THEN regexp_extract(line, '"responsecode":"([^"]*)', 1)
         WHEN contains(line, '\"responsecode\":\"') THEN regexp_extract(line, '\\"responsecode\\":\\"(.*?)(\\"|$)', 1)
         ELSE 'noresponsecode' END AS respcode
  FROM search_lines
)
SELECT ccode, code, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT imei) FILTER (WHERE imei NOT IN ('noimei', '')) AS BIGINT) AS devices
FROM sr GROUP BY ALL
