--STANDALONE
SELECT impression_id, count(*) AS landings,
       count(*) - count(DISTINCT (impression_id, article_id, reader_id, author_id, read_date, read_at, device_type,
                                   platform, read_duration_sec, is_completed, landed_at)) AS exact_copies,
       count(DISTINCT device_type) + max(CASE WHEN device_type IS NULL THEN 1 ELSE 0 END) AS device_types,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       count(DISTINCT (article_id, reader_id, author_id, read_date, read_at, device_type, platform,
                       read_duration_sec, is_completed)) > 1 AS changed
FROM article_impressions GROUP BY impression_id HAVING count(*) >= 2
