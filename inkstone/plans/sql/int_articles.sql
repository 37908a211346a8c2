SELECT * FROM int_articles
