SELECT article_id, true AS is_deleted, TIMESTAMPTZ '2025-06-08 00:00:00+00' AS deleted_at FROM kept_articles
WHERE is_deleted = false AND article_id NOT IN (SELECT id FROM live_article_ids WHERE id IS NOT NULL)
