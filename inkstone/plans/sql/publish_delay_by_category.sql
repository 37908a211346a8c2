SELECT category, count(*) AS articles, count(days_to_publish) AS published,
       avg(CAST(days_to_publish AS DOUBLE)) AS avg_days, min(days_to_publish) AS min_days,
       max(days_to_publish) AS max_days, count(*) FILTER (WHERE days_to_publish < 0) AS early
FROM kept_articles GROUP BY category
