SELECT CAST(row_number() OVER (ORDER BY k.article_id) AS BIGINT) AS activity_key, k.article_id, a.author_key,
       CAST(strftime(timezone('Asia/Jakarta', k.published_at), '%Y%m%d') AS INTEGER) AS published_date_key,
       CAST(strftime(timezone('Asia/Jakarta', k.created_at), '%Y%m%d') AS INTEGER) AS created_date_key,
       CAST(strftime(timezone('Asia/Jakarta', k.updated_at), '%Y%m%d') AS INTEGER) AS updated_date_key,
       CAST(length(coalesce(k.content, '')) AS INTEGER) AS content_length, k.word_count, k.days_to_publish,
       0 AS like_count, 0 AS comment_count, k.is_published, k.is_deleted
FROM kept_articles k
JOIN (SELECT author_id, CAST(row_number() OVER (ORDER BY author_id) AS BIGINT) AS author_key FROM one_author) a
  ON k.author_id = a.author_id
