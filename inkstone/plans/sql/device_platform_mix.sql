, g AS (SELECT read_date, device_class, platform, count(*) AS reads FROM facts GROUP BY ALL)
SELECT read_date, device_class, platform, reads,
       CAST(reads AS DOUBLE) / CAST(sum(reads) OVER (PARTITION BY read_date) AS DOUBLE) AS share FROM g
