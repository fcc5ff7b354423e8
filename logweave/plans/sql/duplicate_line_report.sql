SELECT 'onoff_lines' AS table_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines, CAST(count(*) - count(DISTINCT line) AS BIGINT) AS repeated_lines, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM onoff_lines)) AS BIGINT) AS exact_copies FROM onoff_lines UNION ALL SELECT 'click_lines' AS table_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines, CAST(count(*) - count(DISTINCT line) AS BIGINT) AS repeated_lines, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM click_lines)) AS BIGINT) AS exact_copies FROM click_lines UNION ALL SELECT 'api_lines' AS table_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines, CAST(count(*) - count(DISTINCT line) AS BIGINT) AS repeated_lines, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM api_lines)) AS BIGINT) AS exact_copies FROM api_lines UNION ALL SELECT 'search_lines' AS table_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines, CAST(count(*) - count(DISTINCT line) AS BIGINT) AS repeated_lines, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM search_lines)) AS BIGINT) AS exact_copies FROM search_lines UNION ALL SELECT 'access_lines' AS table_name, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT line) AS BIGINT) AS distinct_lines, CAST(count(*) - count(DISTINCT line) AS BIGINT) AS repeated_lines, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM access_lines)) AS BIGINT) AS exact_copies FROM access_lines
