--STANDALONE
SELECT DISTINCT * FROM article_changes
WHERE updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-08 00:00:00+00'
