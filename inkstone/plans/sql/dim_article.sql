SELECT CAST(row_number() OVER (ORDER BY k.article_id) AS BIGINT) AS article_key, k.article_id, k.title, k.category,
       k.slug, k.word_count, a.author_key,
       CAST(strftime(timezone('Asia/Jakarta', k.published_at), '%Y%m%d') AS INTEGER) AS published_date_key,
       CAST(strftime(timezone('Asia/Jakarta', k.created_at), '%Y%m%d') AS INTEGER) AS created_date_key,
       k.days_to_publish, k.is_deleted, k.deleted_at
FROM kept_articles k
JOIN (SELECT author_id, CAST(row_number() OVER (ORDER BY author_id) AS BIGINT) AS author_key FROM one_author) a
  ON k.author_id = a.author_id
