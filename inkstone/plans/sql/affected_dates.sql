--STANDALONE
SELECT DISTINCT read_date FROM (
  SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY landed_at, device_type NULLS FIRST, article_id NULLS FIRST, reader_id NULLS FIRST, author_id NULLS FIRST, read_date NULLS FIRST, read_at NULLS FIRST, platform NULLS FIRST, read_duration_sec NULLS FIRST, is_completed NULLS FIRST) AS rn
  FROM article_impressions)
WHERE rn = 1 AND landed_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND landed_at < TIMESTAMPTZ '2025-06-08 00:00:00+00'
  AND read_date IS NOT NULL
