SELECT * FROM cur_articles
