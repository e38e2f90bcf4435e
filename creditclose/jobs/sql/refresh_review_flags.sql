-- uses: refreshed_first_close
SELECT * EXCLUDE (old_status) FROM refreshed_first_close
