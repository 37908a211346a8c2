SELECT author_id, read_date, count(*) AS reads, count(DISTINCT reader_id) AS readers,
       count(DISTINCT article_id) AS articles, count(*) FILTER (WHERE is_completed) AS completed
FROM facts GROUP BY author_id, read_date
