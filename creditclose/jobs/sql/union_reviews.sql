-- uses: distinct_reviews
SELECT * EXCLUDE (key_f) FROM distinct_reviews
