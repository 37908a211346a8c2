SELECT impression_id, article_id,
       CASE WHEN reader_id IN (SELECT reader_id FROM one_reader) THEN reader_id END AS reader_id,
       CASE WHEN author_id IN (SELECT author_id FROM one_author) THEN author_id END AS author_id,
       read_date, read_at, device_type, platform, read_duration_sec, is_completed
FROM first_landing
WHERE article_id IS NULL
   OR article_id IN (SELECT id FROM cur_articles WHERE id IN (SELECT id FROM live_article_ids))
