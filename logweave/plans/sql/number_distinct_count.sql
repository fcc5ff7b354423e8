WITH tok AS (SELECT unnest(string_split(line, ',')) AS tel_num FROM number_lists),
vc AS (SELECT tel_num, count(*) AS cnts FROM tok WHERE length(tel_num) >= 2 GROUP BY tel_num)
SELECT CAST(count(*) AS BIGINT) AS distinct_values FROM vc
