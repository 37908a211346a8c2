--STANDALONE
WITH before AS (SELECT id FROM articles UNION SELECT id FROM article_changes),
removed AS (SELECT id FROM before WHERE id NOT IN (SELECT id FROM live_article_ids WHERE id IS NOT NULL))
SELECT * FROM article_impressions WHERE article_id IS NULL OR article_id NOT IN (SELECT id FROM removed WHERE id IS NOT NULL)
