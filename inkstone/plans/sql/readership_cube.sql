SELECT concat_ws(',', CASE WHEN grouping(month) = 0 THEN 'month' END,
                      CASE WHEN grouping(category) = 0 THEN 'category' END,
                      CASE WHEN grouping(membership_type) = 0 THEN 'membership_type' END,
                      CASE WHEN grouping(device_class) = 0 THEN 'device_class' END) AS grouped_by,
       month, category, membership_type, device_class,
       count(*) AS reads, count(DISTINCT reader_id) AS readers, count(DISTINCT article_id) AS articles,
       count(*) FILTER (WHERE is_completed) AS completed
FROM (SELECT *, CAST(date_trunc('month', read_date) AS DATE) AS month FROM facts)
GROUP BY CUBE (month, category, membership_type, device_class)
HAVING count(*) > 0
