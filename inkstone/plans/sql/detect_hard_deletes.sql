SELECT article_id FROM kept_articles
WHERE is_deleted = false AND article_id NOT IN (SELECT id FROM live_article_ids WHERE id IS NOT NULL)
