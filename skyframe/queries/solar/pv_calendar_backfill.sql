-- uses: calendar_windows, owned_readings
WITH due AS (
    SELECT * FROM (
        SELECT *, if(dataset = 'passiv_5min_monthly', 5, 30) AS period_mins, unnest([1, 2]) AS run_no,
               unnest([TIMESTAMP '2024-02-01 20:00:00', TIMESTAMP '2025-01-06 20:00:00']) AS as_of
        FROM calendar_windows WHERE dataset IN ('passiv_5min_monthly', 'passiv_30min_monthly'))
    WHERE window_start >= start_date AND window_end <= as_of
    QUALIFY row_number() OVER (PARTITION BY dataset, run_no ORDER BY window_start DESC) > lag_windows
), built AS (
    SELECT dataset, window_start, run_no,
           strftime(window_start, '%Y/%m/%Y%m_') || any_value(due.period_mins) || 'min.parquet' AS path,
           count(*) AS n_rows, count(DISTINCT ss_id) AS n_systems, max(received_at) AS last_received
    FROM due JOIN owned_readings r ON r.period_mins = due.period_mins AND received_at < as_of
         AND datetime_gmt >= window_start AND datetime_gmt < window_end
    GROUP BY dataset, window_start, run_no
    QUALIFY run_no = min(run_no) OVER (PARTITION BY dataset, window_start)
)
SELECT dataset, window_start, window_end, built.run_no, path,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_systems, 0) AS n_systems, last_received
FROM due LEFT JOIN built USING (dataset, window_start) WHERE due.run_no = 2
