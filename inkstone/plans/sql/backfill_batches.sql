--STANDALONE
WITH a AS (
  SELECT strftime(timezone('UTC', updated_at), '%Y%m') AS batch_id, count(*) AS n FROM articles
  WHERE updated_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
  GROUP BY 1),
f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY landed_at, device_type NULLS FIRST, article_id NULLS FIRST, reader_id NULLS FIRST, author_id NULLS FIRST, read_date NULLS FIRST, read_at NULLS FIRST, platform NULLS FIRST, read_duration_sec NULLS FIRST, is_completed NULLS FIRST) AS rn
    FROM article_impressions WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00') WHERE rn = 1),
i AS (
  SELECT strftime(timezone('UTC', read_at), '%Y%m') AS batch_id, count(*) AS n FROM f
  WHERE read_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND read_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
  GROUP BY 1)
SELECT coalesce(a.batch_id, i.batch_id) AS batch_id, coalesce(a.n, 0) AS articles, coalesce(i.n, 0) AS impressions
FROM a FULL OUTER JOIN i ON a.batch_id = i.batch_id
