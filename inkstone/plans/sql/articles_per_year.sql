SELECT CAST(CAST(strftime(timezone('Asia/Jakarta', created_at), '%Y%m%d') AS INTEGER) // 10000 AS INTEGER) AS year,
       count(*) AS articles
FROM kept_articles WHERE is_deleted = false GROUP BY 1 ORDER BY 1
