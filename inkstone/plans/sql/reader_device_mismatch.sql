, r AS (SELECT reader_id, device_class,
          CASE WHEN preferred_device IS NULL OR preferred_device = '' THEN 'unknown'
               WHEN contains(lower(preferred_device), 'mobile') THEN 'mobile'
               WHEN contains(lower(preferred_device), 'tablet') THEN 'tablet' ELSE 'desktop' END AS preferred_class
        FROM facts),
pc AS (SELECT reader_id, preferred_class, device_class, count(*) AS n FROM r GROUP BY ALL)
SELECT reader_id, preferred_class, sum(n)::BIGINT AS reads,
       coalesce(sum(n) FILTER (WHERE device_class <> preferred_class), 0)::BIGINT AS other_class_reads,
       arg_min(device_class, (-n, device_class)) AS main_class
FROM pc GROUP BY reader_id, preferred_class
