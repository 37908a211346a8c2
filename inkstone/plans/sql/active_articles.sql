SELECT article_id, title, category FROM kept_articles WHERE is_deleted = false
