, per_cat AS (SELECT reader_id, category, count(*) AS n FROM facts WHERE category IS NOT NULL GROUP BY ALL),
top AS (SELECT reader_id, arg_min(category, (-n, category)) AS top_category FROM per_cat GROUP BY reader_id)
SELECT f.reader_id, count(*) AS reads, count(DISTINCT article_id) AS articles, count(DISTINCT category) AS categories,
       count(*) FILTER (WHERE is_completed) AS completed,
       CAST(coalesce(sum(read_duration_sec) FILTER (WHERE read_duration_sec > 0), 0) AS BIGINT) AS seconds,
       min(read_at) AS first_read_at, max(read_at) AS last_read_at, any_value(t.top_category) AS top_category
FROM facts f LEFT JOIN top t ON f.reader_id = t.reader_id GROUP BY f.reader_id
