SELECT CASE WHEN follower_count IS NULL OR follower_count < 10000 THEN 'nano' WHEN follower_count < 100000 THEN 'micro'
            WHEN follower_count < 500000 THEN 'mid' WHEN follower_count < 1000000 THEN 'macro' ELSE 'mega' END AS follower_tier,
       is_verified, count(DISTINCT author_id) AS authors, count(*) AS reads,
       count(*) FILTER (WHERE is_completed) AS completed
FROM facts GROUP BY 1, 2
