SELECT row_number() OVER (ORDER BY read_at, impression_id) AS position,
       impression_id, article_id, reader_id, author_id, read_at, device_class, platform, read_duration_sec, is_completed
FROM int_imp
