SELECT CAST(row_number() OVER (ORDER BY author_id) AS BIGINT) AS author_key, author_id, author_name, author_age,
       CASE WHEN author_age IS NULL THEN 'Unknown' WHEN author_age < 18 THEN '<18' WHEN author_age < 25 THEN '18-24'
            WHEN author_age < 35 THEN '25-34' WHEN author_age < 45 THEN '35-44' WHEN author_age < 55 THEN '45-54'
            ELSE '55+' END AS age_group,
       author_city, author_province, author_education,
       CAST(CASE author_education WHEN 'SMA' THEN 1 WHEN 'D3' THEN 2 WHEN 'S1' THEN 3 WHEN 'S2' THEN 4
            WHEN 'S3' THEN 5 ELSE 0 END AS INTEGER) AS edu_level,
       specialty, is_verified, follower_count,
       CASE WHEN follower_count IS NULL OR follower_count < 10000 THEN 'nano' WHEN follower_count < 100000 THEN 'micro'
            WHEN follower_count < 500000 THEN 'mid' WHEN follower_count < 1000000 THEN 'macro' ELSE 'mega' END AS follower_tier,
       joined_at
FROM one_author
