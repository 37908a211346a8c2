, words AS (
  SELECT id, unnest(list_concat(regexp_extract_all(lower(title), '[\p{L}\p{N}]+'),
                                regexp_extract_all(lower(coalesce(content, '')), '[\p{L}\p{N}]+'))) AS word
  FROM cur_articles WHERE deleted_at IS NULL
),
counted AS (SELECT id, word, count(*) AS occurrences FROM words GROUP BY ALL),
scored AS (
  SELECT *, occurrences * ln((SELECT count(DISTINCT id) FROM words) / articles) AS score
  FROM counted JOIN (SELECT word, count(*) AS articles FROM counted GROUP BY word) USING (word)
)
SELECT id AS article_id, CAST(row_number() OVER best AS INTEGER) AS rank, word, occurrences, articles, score
FROM scored WHERE score > 0
WINDOW best AS (PARTITION BY id ORDER BY round(score, 10) DESC, word)
QUALIFY rank <= 10
