, flagged AS (
  SELECT i.impression_id, i.article_id, i.reader_id, i.author_id, i.read_date,
         i.article_id IN (SELECT article_id FROM kept_articles) AS ka,
         i.reader_id IN (SELECT reader_id FROM one_reader) AS kr,
         i.author_id IN (SELECT author_id FROM one_author) AS ku
  FROM int_imp i)
SELECT impression_id, article_id, reader_id, author_id, read_date,
       list_filter([CASE WHEN ka IS NOT TRUE THEN 'unknown_article' END,
                    CASE WHEN kr IS NOT TRUE THEN 'unknown_reader' END,
                    CASE WHEN ku IS NOT TRUE THEN 'unknown_author' END], lambda x: x IS NOT NULL) AS reasons
FROM flagged WHERE ka IS NOT TRUE OR kr IS NOT TRUE OR ku IS NOT TRUE
