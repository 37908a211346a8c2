, aged AS (
  SELECT reader_id,
         (epoch_us(read_at) - epoch_us(published_at)
          - (((epoch_us(read_at) - epoch_us(published_at)) % 86400000000) + 86400000000) % 86400000000) // 86400000000 AS d
  FROM facts)
SELECT CASE WHEN d IS NULL THEN 'unpublished' WHEN d < 0 THEN 'before_publication' WHEN d = 0 THEN '0'
            WHEN d = 1 THEN '1' WHEN d < 7 THEN '2-6' WHEN d < 30 THEN '7-29' WHEN d < 365 THEN '30-364'
            ELSE '365+' END AS age_band,
       count(*) AS reads, count(DISTINCT reader_id) AS readers
FROM aged GROUP BY 1
