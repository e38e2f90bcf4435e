-- uses: join_reviews
SELECT source_code, account_id, formatted_id, review_check_status AS check_status,
       if(review_found, 'Y', 'N') AS included
FROM join_reviews
