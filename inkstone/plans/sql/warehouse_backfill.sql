--STANDALONE
WITH one_author AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM authors WHERE author_id IS NOT NULL) WHERE rn = 1),
one_reader AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reader_id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM readers WHERE reader_id IS NOT NULL) WHERE rn = 1),
arts AS (
  SELECT a.id, a.category FROM articles a JOIN one_author u ON a.author_id = u.author_id
  WHERE a.updated_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND a.updated_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'),
first_landing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY impression_id ORDER BY landed_at, device_type NULLS FIRST, article_id NULLS FIRST, reader_id NULLS FIRST, author_id NULLS FIRST, read_date NULLS FIRST, read_at NULLS FIRST, platform NULLS FIRST, read_duration_sec NULLS FIRST, is_completed NULLS FIRST) AS rn
    FROM article_impressions WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00') WHERE rn = 1),
facts AS (
  SELECT f.read_date, f.article_id, f.reader_id, f.read_duration_sec, f.is_completed, f.platform,
         CASE WHEN f.device_type IS NULL OR f.device_type = '' THEN 'unknown'
              WHEN contains(lower(f.device_type), 'mobile') THEN 'mobile'
              WHEN contains(lower(f.device_type), 'tablet') THEN 'tablet' ELSE 'desktop' END AS device_class,
         a.category, u.author_province, r.reader_province, r.membership_type
  FROM first_landing f
  JOIN arts a ON f.article_id = a.id
  JOIN one_reader r ON f.reader_id = r.reader_id
  JOIN one_author u ON f.author_id = u.author_id
  WHERE f.read_at >= TIMESTAMPTZ '2016-01-01 00:00:00+00' AND f.read_at < TIMESTAMPTZ '2025-06-01 00:00:00+00')
SELECT read_date,
       CAST(strftime(read_date, '%Y%m%d') AS INTEGER) AS read_date_key,
       category, author_province, reader_province, device_class, platform, membership_type,
       count(*) AS total_reads,
       count(DISTINCT article_id) AS unique_articles,
       count(DISTINCT reader_id) AS unique_readers,
       CAST(CASE WHEN count(read_duration_sec) = 0 THEN NULL ELSE
         CAST(sign(sum(read_duration_sec)) * ((abs(CAST(sum(read_duration_sec) AS BIGINT)) * 200 + count(read_duration_sec))
              // (2 * count(read_duration_sec))) AS DECIMAL(18,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_read_duration_sec,
       count(*) FILTER (WHERE is_completed) AS completed_reads,
       CAST(CAST((count(*) FILTER (WHERE is_completed) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(6,4)) AS completion_rate
FROM facts
GROUP BY read_date, category, author_province, reader_province, device_class, platform, membership_type
