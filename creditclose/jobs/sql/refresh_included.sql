-- uses: refreshed_first_close
SELECT * EXCLUDE (was_included, old_status) REPLACE (old_status AS check_status)
FROM refreshed_first_close
