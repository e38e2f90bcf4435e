-- uses: refreshed_first_close
SELECT * EXCLUDE (was_included, old_status) REPLACE (was_included AS included)
FROM refreshed_first_close
