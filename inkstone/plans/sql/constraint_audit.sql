--STANDALONE
WITH f AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY landed_at, device_type NULLS FIRST, article_id NULLS FIRST, reader_id NULLS FIRST, author_id NULLS FIRST, read_date NULLS FIRST, read_at NULLS FIRST, platform NULLS FIRST, read_duration_sec NULLS FIRST, is_completed NULLS FIRST) AS rn
    FROM article_impressions) WHERE rn = 1),
ids AS (SELECT id FROM articles UNION SELECT id FROM article_changes)
SELECT 'authors_id_unique' AS rule, CAST(count(*) - count(DISTINCT author_id) AS BIGINT) AS violations FROM authors
UNION ALL SELECT 'readers_id_unique', count(*) - count(DISTINCT reader_id) FROM readers
UNION ALL SELECT 'articles_id_unique', count(*) - count(DISTINCT id) FROM articles
UNION ALL SELECT 'articles_title_not_null', count(*) FILTER (WHERE title IS NULL) FROM articles
UNION ALL SELECT 'articles_author_fk', count(*) FROM articles WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
UNION ALL SELECT 'changes_author_fk', count(*) FROM article_changes WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
UNION ALL SELECT 'impressions_id_unique', count(*) - count(DISTINCT impression_id) FROM article_impressions
UNION ALL SELECT 'impressions_article_fk', count(*) FROM f WHERE article_id IS NOT NULL AND article_id NOT IN (SELECT id FROM ids WHERE id IS NOT NULL)
UNION ALL SELECT 'impressions_reader_fk', count(*) FROM f WHERE reader_id IS NOT NULL AND reader_id NOT IN (SELECT reader_id FROM readers WHERE reader_id IS NOT NULL)
UNION ALL SELECT 'impressions_author_fk', count(*) FROM f WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT author_id FROM authors WHERE author_id IS NOT NULL)
UNION ALL SELECT 'impressions_read_at_not_null', count(*) FILTER (WHERE read_at IS NULL) FROM article_impressions
UNION ALL SELECT 'articles_published_calendar', count(*) FROM articles
  WHERE published_at IS NOT NULL
    AND (CAST(strftime(timezone('Asia/Jakarta', published_at), '%Y%m%d') AS INTEGER) < 20160101
         OR CAST(strftime(timezone('Asia/Jakarta', published_at), '%Y%m%d') AS INTEGER) > 20351231)
