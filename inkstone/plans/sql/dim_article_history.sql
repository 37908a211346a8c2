, writes AS (
  SELECT *, coalesce(updated_at, created_at) AS state_time, deleted_at IS NOT NULL AS is_deleted
  FROM (SELECT id, title, category, author_id, created_at, updated_at, deleted_at, 0 AS src, NULL AS captured_at FROM articles
        UNION ALL
        SELECT id, title, category, author_id, created_at, updated_at, deleted_at, 1, captured_at FROM article_changes)
),
states AS (
  SELECT * FROM writes
  QUALIFY row_number() OVER (PARTITION BY id, state_time
    ORDER BY updated_at DESC NULLS LAST, src DESC, captured_at DESC NULLS LAST, title DESC NULLS LAST) = 1
),
starts AS (
  SELECT * FROM states
  WINDOW w AS (PARTITION BY id ORDER BY state_time NULLS FIRST)
  QUALIFY row_number() OVER w = 1
       OR lag(title) OVER w IS DISTINCT FROM title OR lag(category) OVER w IS DISTINCT FROM category
       OR lag(author_id) OVER w IS DISTINCT FROM author_id OR lag(is_deleted) OVER w IS DISTINCT FROM is_deleted
),
versions AS (
  SELECT id AS article_id, CAST(row_number() OVER w AS INTEGER) AS version, title, category, author_id, is_deleted,
         CASE WHEN row_number() OVER w > 1 THEN state_time END AS valid_from, lead(state_time) OVER w AS valid_to
  FROM starts WINDOW w AS (PARTITION BY id ORDER BY state_time NULLS FIRST)
)
SELECT v.*, (SELECT count(*) FROM int_imp i
             WHERE i.article_id = v.article_id AND (v.valid_from IS NULL OR i.read_at >= v.valid_from)
               AND (v.valid_to IS NULL OR i.read_at < v.valid_to)) AS reads
FROM versions v
