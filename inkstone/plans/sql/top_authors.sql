, c AS (SELECT author_id, count(*) AS active_articles FROM kept_articles WHERE is_deleted = false GROUP BY author_id)
SELECT CAST(row_number() OVER (ORDER BY c.active_articles DESC, c.author_id) AS INTEGER) AS rank, c.author_id,
       u.author_name, c.active_articles
FROM c LEFT JOIN one_author u ON c.author_id = u.author_id
ORDER BY c.active_articles DESC, c.author_id LIMIT 10
