-- uses: scan_times
SELECT collection_id, scan_time AS last_before,
       lead(scan_time) OVER (PARTITION BY collection_id ORDER BY scan_time) AS first_after,
       ceil(datediff('minute', scan_time, first_after) / cadence)::BIGINT - 1 AS n_missing
FROM scan_times
QUALIFY n_missing > 0
