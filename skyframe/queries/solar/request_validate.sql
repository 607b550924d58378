SELECT request_id,
       CASE WHEN start_at IS NULL OR end_at IS NULL THEN 'missing_bound'
            WHEN start_at > submitted_at THEN 'start_in_future'
            WHEN end_at > submitted_at THEN 'end_in_future'
            WHEN end_at <= start_at THEN 'end_not_after_start'
            WHEN period_mins IS NULL OR period_mins NOT IN (5, 30) THEN 'bad_period' END AS error,
       CASE WHEN error IS NULL
            THEN if(period_mins = 5, 'reading_integrated_5mins', 'reading_integrated') END AS endpoint
FROM build_requests
WHERE job = 'pv_readings'
