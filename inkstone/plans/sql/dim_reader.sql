SELECT CAST(row_number() OVER (ORDER BY reader_id) AS BIGINT) AS reader_key, reader_id, reader_age,
       CASE WHEN reader_age IS NULL THEN 'Unknown' WHEN reader_age < 18 THEN '<18' WHEN reader_age < 25 THEN '18-24'
            WHEN reader_age < 35 THEN '25-34' WHEN reader_age < 45 THEN '35-44' WHEN reader_age < 55 THEN '45-54'
            ELSE '55+' END AS age_group,
       reader_city, reader_province, membership_type, preferred_device,
       CASE WHEN preferred_device IS NULL OR preferred_device = '' THEN 'unknown'
            WHEN contains(lower(preferred_device), 'mobile') THEN 'mobile'
            WHEN contains(lower(preferred_device), 'tablet') THEN 'tablet' ELSE 'desktop' END AS device_class,
       registered_at
FROM one_reader
