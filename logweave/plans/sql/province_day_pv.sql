SELECT day_id, province_code, CAST(sum(pv_cnts) AS BIGINT) AS pv_cnts FROM pv_daily GROUP BY day_id, province_code
