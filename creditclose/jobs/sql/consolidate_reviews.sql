-- uses: union_reviews
SELECT * EXCLUDE (period_suffix) FROM union_reviews WHERE period_suffix = '123117'
