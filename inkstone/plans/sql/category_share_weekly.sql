, g AS (SELECT CAST(read_date - CAST(isodow(read_date) - 1 AS INTEGER) AS DATE) AS week_start, category, count(*) AS reads
        FROM facts GROUP BY ALL)
SELECT week_start, category, reads,
       CAST(reads AS DOUBLE) / CAST(sum(reads) OVER (PARTITION BY week_start) AS DOUBLE) AS share FROM g
