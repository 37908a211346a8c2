SELECT author_province, reader_province, count(*) AS reads, count(DISTINCT reader_id) AS readers,
       count(DISTINCT author_id) AS authors
FROM facts GROUP BY ALL
