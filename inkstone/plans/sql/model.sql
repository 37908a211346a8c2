-- Shared common table expressions. Whitespace is Python's 29 code points.
cur_articles AS (
  SELECT id, title, content, category, slug, published_at, author_id, created_at, updated_at, deleted_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY updated_at DESC NULLS LAST, src DESC, captured_at DESC NULLS LAST, title DESC NULLS LAST,
               content NULLS FIRST, category NULLS FIRST, slug NULLS FIRST, published_at NULLS FIRST,
               author_id NULLS FIRST, created_at NULLS FIRST, deleted_at NULLS FIRST) AS rn
    FROM (
      SELECT id, title, content, category, slug, published_at, author_id, created_at, updated_at, deleted_at,
             CAST(NULL AS TIMESTAMPTZ) AS captured_at, 0 AS src FROM articles
      UNION ALL
      SELECT id, title, content, category, slug, published_at, author_id, created_at, updated_at, deleted_at,
             captured_at, 1 AS src FROM article_changes
    )
  ) WHERE rn = 1
),
int_articles AS (
  SELECT id, title, content, category, slug,
         CAST(len(regexp_extract_all(coalesce(content, ''), '[^\x09-\x0D\x1C-\x20\x85\xA0\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS INTEGER) AS word_count,
         published_at, author_id, created_at, updated_at, deleted_at,
         deleted_at IS NOT NULL AS is_deleted,
         published_at IS NOT NULL AS is_published,
         CAST((epoch_us(published_at) - epoch_us(created_at)
               - (((epoch_us(published_at) - epoch_us(created_at)) % 86400000000) + 86400000000) % 86400000000)
              // 86400000000 AS INTEGER) AS days_to_publish
  FROM cur_articles
),
one_author AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM authors WHERE author_id IS NOT NULL) WHERE rn = 1
),
one_reader AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reader_id ORDER BY updated_at DESC NULLS LAST) AS rn
    FROM readers WHERE reader_id IS NOT NULL) WHERE rn = 1
),
kept_articles AS (
  SELECT a.*, a.id AS article_id FROM int_articles a JOIN one_author u ON a.author_id = u.author_id
),
first_landing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY impression_id
      ORDER BY landed_at, device_type NULLS FIRST, article_id NULLS FIRST, reader_id NULLS FIRST,
               author_id NULLS FIRST, read_date NULLS FIRST, read_at NULLS FIRST, platform NULLS FIRST,
               read_duration_sec NULLS FIRST, is_completed NULLS FIRST) AS rn
    FROM article_impressions) WHERE rn = 1
),
int_imp AS (
  SELECT impression_id, article_id, reader_id, author_id, read_date, read_at, device_type,
         CASE WHEN device_type IS NULL OR device_type = '' THEN 'unknown'
              WHEN contains(lower(device_type), 'mobile') THEN 'mobile'
              WHEN contains(lower(device_type), 'tablet') THEN 'tablet'
              ELSE 'desktop' END AS device_class,
         platform, read_duration_sec,
         CAST(CAST(sign(nullif(read_duration_sec, 0)) * ((abs(CAST(read_duration_sec AS BIGINT)) * 200 + 60) // 120) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS read_duration_min,
         is_completed,
         CAST(hour(timezone('UTC', read_at)) AS INTEGER) AS hour_of_day,
         CAST(isodow(timezone('UTC', read_at)) AS INTEGER) AS day_of_week
  FROM first_landing
),
facts AS (
  SELECT i.*, k.category, k.word_count, k.published_at, k.is_deleted AS article_is_deleted,
         k.deleted_at AS article_deleted_at,
         r.reader_province, r.membership_type, r.preferred_device,
         u.author_province, u.follower_count, u.is_verified
  FROM int_imp i
  JOIN kept_articles k ON i.article_id = k.article_id
  JOIN one_reader r ON i.reader_id = r.reader_id
  JOIN one_author u ON i.author_id = u.author_id
)
