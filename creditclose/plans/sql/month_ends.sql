-- The calendar of month-ends that a two-digit year can name.
SELECT month_no, day, CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key,
       strftime(day, '%m%d%y') AS period_suffix
FROM (SELECT i AS month_no, last_day(DATE '2000-01-01' + to_months(CAST(i AS INTEGER))) AS day
      FROM range(1200) AS months (i))
