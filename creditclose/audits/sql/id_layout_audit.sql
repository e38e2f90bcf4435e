SELECT date_key, upper(rtrim(source_code, ' ')) AS source_code,
       CASE WHEN coalesce(formatted_id, '') = '' THEN 'missing'
            WHEN formatted_id = '00-00000000' THEN 'stand_in'
            WHEN formatted_id <> trim(formatted_id, ' ') THEN 'padded'
            WHEN formatted_id SIMILAR TO '[0-9]{2}-7[0-9]{5}-[0-9A-Za-z]' THEN 'seven_dashed'
            WHEN formatted_id LIKE '___7%' THEN 'seven_other'
            WHEN formatted_id SIMILAR TO '[0-9]{2}-[0-9]{8}' THEN 'standard'
            ELSE 'other' END AS layout,
       count(*) AS row_count, count(DISTINCT formatted_id) AS distinct_ids
FROM loans
GROUP BY 1, 2, 3
