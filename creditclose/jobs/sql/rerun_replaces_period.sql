-- uses: reconcile_all_periods
SELECT * FROM reconcile_all_periods WHERE date_key IN (20171130, 20171231)
