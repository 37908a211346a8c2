--STANDALONE
WITH before AS (SELECT id FROM articles UNION SELECT id FROM article_changes),
removed AS (SELECT id FROM before WHERE id NOT IN (SELECT id FROM live_article_ids WHERE id IS NOT NULL))
SELECT id, deleted_at FROM article_deleted
UNION
SELECT id, TIMESTAMPTZ '2025-06-08 00:00:00+00' FROM removed
