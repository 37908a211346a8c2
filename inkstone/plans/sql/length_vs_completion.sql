SELECT CASE WHEN word_count <= 0 THEN '0' WHEN word_count < 100 THEN '1-99' WHEN word_count < 300 THEN '100-299'
            WHEN word_count < 1000 THEN '300-999' ELSE '1000+' END AS length_band,
       count(*) AS reads, count(*) FILTER (WHERE is_completed) AS completed,
       CAST(CAST((count(*) FILTER (WHERE is_completed) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS completion_rate,
       CAST(CASE WHEN count(read_duration_sec) = 0 THEN NULL ELSE
         CAST(sign(sum(read_duration_sec)) * ((abs(CAST(sum(read_duration_sec) AS BIGINT)) * 200 + count(read_duration_sec))
              // (2 * count(read_duration_sec))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_duration_sec
FROM facts GROUP BY 1
