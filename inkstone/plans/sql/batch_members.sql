--STANDALONE
WITH staged AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, captured_at DESC NULLS LAST, title DESC NULLS LAST) AS rn
    FROM article_changes
    WHERE updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-08 00:00:00+00')
  WHERE rn = 1),
reads AS (
  SELECT reader_id FROM article_impressions
  WHERE landed_at < TIMESTAMPTZ '2025-06-08 00:00:00+00' AND read_at > TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT DISTINCT 'author' AS member_type, author_id AS member_id FROM authors WHERE author_id IN (SELECT author_id FROM staged)
UNION
SELECT DISTINCT 'reader', reader_id FROM readers WHERE reader_id IN (SELECT reader_id FROM reads)
