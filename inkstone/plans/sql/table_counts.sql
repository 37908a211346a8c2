SELECT 'dim_author' AS table_name, count(*) AS row_count FROM one_author
UNION ALL SELECT 'dim_reader', count(*) FROM one_reader
UNION ALL SELECT 'dim_article', count(*) FROM kept_articles
UNION ALL SELECT 'fact_article_activity', count(*) FROM kept_articles
UNION ALL SELECT 'fact_article_impression', count(*) FROM facts
