-- uses: reconcile_all_periods
SELECT * FROM reconcile_all_periods WHERE date_key = 20171231
