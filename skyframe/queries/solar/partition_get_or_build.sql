-- uses: dated_readings
SELECT period_mins, partition_month, if(was_stored, 'stored', 'built') AS origin, count(*) AS n_rows,
       count(DISTINCT ss_id) AS n_systems, max(received_at) AS last_received
FROM (
    SELECT *, received_at < TIMESTAMP '2024-07-01 06:00:00' AS early,
           bool_or(early) OVER (PARTITION BY period_mins, partition_month) AS was_stored
    FROM dated_readings
)
WHERE early OR NOT was_stored
GROUP BY ALL
