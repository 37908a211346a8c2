, wk AS (SELECT DISTINCT reader_id, CAST(read_date - CAST(isodow(read_date) - 1 AS INTEGER) AS DATE) AS week FROM facts),
coh AS (SELECT reader_id, min(week) AS cohort_week FROM wk GROUP BY reader_id),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM coh GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS active,
       any_value(s.cohort_size) AS cohort_size
FROM wk w JOIN coh c USING (reader_id) JOIN sizes s ON s.cohort_week = c.cohort_week
GROUP BY 1, 2
