, ak AS (SELECT article_id, CAST(row_number() OVER (ORDER BY article_id) AS BIGINT) AS article_key FROM kept_articles),
rk AS (SELECT reader_id, CAST(row_number() OVER (ORDER BY reader_id) AS BIGINT) AS reader_key FROM one_reader),
uk AS (SELECT author_id, CAST(row_number() OVER (ORDER BY author_id) AS BIGINT) AS author_key FROM one_author)
SELECT f.impression_id, ak.article_key, rk.reader_key, uk.author_key,
       CAST(strftime(f.read_date, '%Y%m%d') AS INTEGER) AS read_date_key, f.read_at, f.device_type, f.device_class,
       f.platform, f.read_duration_sec, f.read_duration_min, f.is_completed, f.hour_of_day, f.day_of_week
FROM facts f JOIN ak ON f.article_id = ak.article_id JOIN rk ON f.reader_id = rk.reader_id
JOIN uk ON f.author_id = uk.author_id
