, r AS (
  SELECT DISTINCT day, u.reader_id, u.membership_type
  FROM (SELECT reader_id, read_date AS day FROM int_imp
        UNION ALL
        SELECT reader_id, CAST(opened_at AS DATE) FROM app_reads) x
  JOIN one_reader u ON u.reader_id = x.reader_id
), spread AS (
  SELECT day + CAST(ago AS INTEGER) AS day, ago, reader_id, membership_type FROM r, range(28) t(ago)
)
SELECT day, membership_type,
       count(DISTINCT reader_id) FILTER (WHERE ago < 1) AS readers_1d,
       count(DISTINCT reader_id) FILTER (WHERE ago < 7) AS readers_7d,
       count(DISTINCT reader_id) AS readers_28d
FROM spread WHERE day <= (SELECT max(day) FROM r)
GROUP BY ALL
