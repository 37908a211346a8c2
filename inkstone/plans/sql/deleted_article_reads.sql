SELECT article_id, article_deleted_at AS deleted_at,
       count(*) FILTER (WHERE read_at >= article_deleted_at) AS reads_after,
       count(DISTINCT reader_id) FILTER (WHERE read_at >= article_deleted_at) AS readers_after,
       count(*) AS reads_total
FROM facts WHERE article_is_deleted AND article_deleted_at IS NOT NULL
GROUP BY article_id, article_deleted_at
HAVING count(*) FILTER (WHERE read_at >= article_deleted_at) > 0
