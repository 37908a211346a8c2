, firsts AS (SELECT reader_id, min(read_date) AS d0 FROM facts GROUP BY reader_id),
days AS (SELECT DISTINCT reader_id, read_date FROM facts)
SELECT d.read_date, count(*) AS readers, count(*) FILTER (WHERE d.read_date = f.d0) AS new_readers,
       count(*) - count(*) FILTER (WHERE d.read_date = f.d0) AS returning
FROM days d JOIN firsts f USING (reader_id) GROUP BY d.read_date
