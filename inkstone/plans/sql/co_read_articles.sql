--STANDALONE
WITH read AS (
  SELECT DISTINCT o.article_id, o.reader_id
  FROM app_reads o JOIN articles a ON a.id = o.article_id
  WHERE o.reader_id IS NOT NULL AND a.deleted_at IS NULL AND a.published_at IS NOT NULL
),
sizes AS (SELECT article_id, count(*) AS n FROM read GROUP BY article_id),
shared AS (
  SELECT x.article_id, y.article_id AS other_id, count(*) AS shared_readers
  FROM read x JOIN read y ON x.reader_id = y.reader_id AND x.article_id <> y.article_id
  GROUP BY ALL
),
ranked AS (
  SELECT s.article_id, s.other_id, shared_readers, shared_readers / (a.n + b.n - shared_readers) AS similarity,
         row_number() OVER (PARTITION BY s.article_id
                            ORDER BY shared_readers / (a.n + b.n - shared_readers) DESC, s.other_id) AS rank
  FROM shared s JOIN sizes a ON a.article_id = s.article_id JOIN sizes b ON b.article_id = s.other_id
)
SELECT article_id, rank, other_id, shared_readers, similarity FROM ranked WHERE rank <= 10
