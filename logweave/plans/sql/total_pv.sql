SELECT CAST(sum(pv_cnts) AS BIGINT) AS pv FROM pv_daily
