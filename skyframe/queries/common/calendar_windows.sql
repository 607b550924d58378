-- The windows of every dataset over two centuries, whatever its start date.
SELECT * FROM (
    SELECT datasets.*, day + to_hours(offset_hours) AS window_start,
           lead(day) OVER (PARTITION BY dataset ORDER BY day) + to_hours(offset_hours) AS window_end
    FROM datasets JOIN range(TIMESTAMP '1920-01-01', TIMESTAMP '2120-01-01', INTERVAL 1 DAY) AS days(day)
      ON CASE unit WHEN 'week' THEN dayofweek(day) = 0 WHEN 'month' THEN dayofmonth(day) = 1
                   WHEN 'year' THEN dayofyear(day) = 1 END
) WHERE window_end IS NOT NULL
