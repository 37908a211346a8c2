--STANDALONE
SELECT id, title, content, category, slug, published_at, author_id, created_at, updated_at, deleted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, captured_at DESC NULLS LAST, title DESC NULLS LAST,
         content NULLS FIRST, category NULLS FIRST, slug NULLS FIRST, published_at NULLS FIRST, author_id NULLS FIRST,
         created_at NULLS FIRST, deleted_at NULLS FIRST) AS rn
  FROM (SELECT DISTINCT * FROM article_changes
        WHERE updated_at >= TIMESTAMPTZ '2025-06-01 00:00:00+00' AND updated_at < TIMESTAMPTZ '2025-06-08 00:00:00+00'))
WHERE rn = 1
