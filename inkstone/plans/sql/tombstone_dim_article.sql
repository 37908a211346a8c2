, gone AS (SELECT article_id FROM kept_articles
           WHERE is_deleted = false AND article_id NOT IN (SELECT id FROM live_article_ids WHERE id IS NOT NULL))
SELECT k.article_id, CAST(row_number() OVER (ORDER BY k.article_id) AS BIGINT) AS article_key,
       CASE WHEN g.article_id IS NOT NULL THEN true ELSE k.is_deleted END AS is_deleted,
       CASE WHEN g.article_id IS NOT NULL THEN TIMESTAMPTZ '2025-06-08 00:00:00+00' ELSE k.deleted_at END AS deleted_at
FROM kept_articles k LEFT JOIN gone g ON k.article_id = g.article_id
