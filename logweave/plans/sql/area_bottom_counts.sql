SELECT CAST(day_id AS VARCHAR) AS date_time, coalesce(province_code, '') AS area_name, CAST(count(*) AS BIGINT) AS count
FROM pv_daily GROUP BY 1, 2 ORDER BY count, date_time, area_name LIMIT 10
