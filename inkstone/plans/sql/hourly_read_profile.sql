SELECT day_of_week, hour_of_day, count(*) AS reads, count(*) FILTER (WHERE is_completed) AS completed,
       CAST(CAST((count(*) FILTER (WHERE is_completed) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS completion_rate
FROM facts GROUP BY ALL
