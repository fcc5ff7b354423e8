SELECT day_id, province_code, CAST(sum(pv_cnts) AS BIGINT) AS pv_cnts FROM pv_daily WHERE day_id BETWEEN 20260301 AND 20260331 GROUP BY day_id, province_code
