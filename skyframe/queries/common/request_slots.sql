-- The slots of every valid meter request.
SELECT request_id, period_mins, unnest(generate_series(low, greatest(low, high - period), period)) AS slot_start
FROM (
    SELECT *, to_minutes(period_mins) AS period,
           time_bucket(period, start_at - INTERVAL 1 MICROSECOND) + period AS low,
           time_bucket(period, end_at - INTERVAL 1 MICROSECOND) + period AS high
    FROM build_requests
    WHERE job = 'pv_readings' AND period_mins IN (5, 30) AND start_at < end_at AND end_at <= submitted_at
)
