, early AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY landed_at, device_type NULLS FIRST, article_id NULLS FIRST, reader_id NULLS FIRST, author_id NULLS FIRST, read_date NULLS FIRST, read_at NULLS FIRST, platform NULLS FIRST, read_duration_sec NULLS FIRST, is_completed NULLS FIRST) AS rn
    FROM article_impressions WHERE landed_at < TIMESTAMPTZ '2025-06-08 00:00:00+00') WHERE rn = 1
), backfilled AS (
  SELECT a.id FROM articles a JOIN one_author u ON a.author_id = u.author_id
  WHERE a.updated_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND a.updated_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
), batch AS (
  SELECT id, author_id FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, captured_at DESC, title DESC) AS rn
    FROM article_changes
    WHERE updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-08 00:00:00+00') WHERE rn = 1
), known AS (
  SELECT id FROM backfilled UNION SELECT b.id FROM batch b JOIN one_author u ON b.author_id = u.author_id
), tried AS (
  SELECT *, read_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' AS old,
         coalesce(article_id IN (SELECT id FROM backfilled), false) AS was_known,
         list_filter([CASE WHEN NOT coalesce(article_id IN (SELECT id FROM known), false) THEN 'unknown_article' END,
                      CASE WHEN NOT coalesce(reader_id IN (SELECT reader_id FROM one_reader), false) THEN 'unknown_reader' END,
                      CASE WHEN NOT coalesce(author_id IN (SELECT author_id FROM one_author), false) THEN 'unknown_author' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM early
  WHERE (read_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND read_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
         AND landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00')
     OR read_at > TIMESTAMPTZ '2025-06-01 00:00:00+00'
)
SELECT impression_id, article_id, read_date, len(reasons) = 0 AS loaded, reasons
FROM tried WHERE len(reasons) > 0 OR (old AND NOT was_known)
