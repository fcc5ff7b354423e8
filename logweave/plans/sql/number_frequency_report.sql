WITH tok AS (SELECT unnest(string_split(line, ',')) AS tel_num FROM number_lists),
vc AS (SELECT tel_num, count(*) AS cnts FROM tok WHERE length(tel_num) >= 2 GROUP BY tel_num)
SELECT CAST(row_number() OVER (ORDER BY cnts DESC, tel_num) AS INTEGER) AS rank, tel_num, CAST(cnts AS BIGINT) AS cnts
FROM vc QUALIFY rank <= 30
