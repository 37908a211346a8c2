SELECT read_date,
       CAST(strftime(read_date, '%Y%m%d') AS INTEGER) AS read_date_key,
       category, author_province, reader_province, device_class, platform, membership_type,
       count(*) AS total_reads,
       count(DISTINCT article_id) AS unique_articles,
       count(DISTINCT reader_id) AS unique_readers,
       CAST(CASE WHEN count(read_duration_sec) = 0 THEN NULL ELSE
         CAST(sign(sum(read_duration_sec)) * ((abs(CAST(sum(read_duration_sec) AS BIGINT)) * 200 + count(read_duration_sec))
              // (2 * count(read_duration_sec))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_read_duration_sec,
       count(*) FILTER (WHERE is_completed) AS completed_reads,
       CAST(CAST((count(*) FILTER (WHERE is_completed) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS completion_rate
FROM facts
GROUP BY read_date, category, author_province, reader_province, device_class, platform, membership_type
