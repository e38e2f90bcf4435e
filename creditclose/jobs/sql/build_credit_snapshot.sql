-- uses: project_snapshot
SELECT * FROM project_snapshot WHERE date_key = 20171231
