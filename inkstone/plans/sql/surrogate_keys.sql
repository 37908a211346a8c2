--STANDALONE
WITH known AS (SELECT DISTINCT author_id FROM authors WHERE author_id IS NOT NULL),
existing AS (
  SELECT id AS article_id, CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS article_key
  FROM articles WHERE updated_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' AND author_id IN (SELECT author_id FROM known)),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, captured_at DESC NULLS LAST,
                                 title DESC NULLS LAST) AS rn
    FROM article_changes
    WHERE updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-08 00:00:00+00')
  WHERE rn = 1 AND author_id IN (SELECT author_id FROM known)),
added AS (
  SELECT id AS article_id,
         (SELECT count(*) FROM existing) + CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS article_key
  FROM latest WHERE id NOT IN (SELECT article_id FROM existing))
SELECT article_id, article_key FROM existing
UNION ALL
SELECT article_id, CAST(article_key AS BIGINT) FROM added
