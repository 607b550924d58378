-- uses: calendar_windows
SELECT dataset, window_start, window_end,
       (row_number() OVER (PARTITION BY dataset ORDER BY window_start))::INT AS window_no
FROM calendar_windows
WHERE window_start >= start_date AND window_end <= TIMESTAMP '2025-06-15'
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY window_start DESC) > lag_windows
