-- uses: scan_times
SELECT collection_id, scan_time, partition_month, (number // size)::INT AS batch_no, (number % size)::INT AS position,
       count(*) OVER (PARTITION BY collection_id, partition_month, batch_no) < size AS is_short
FROM (
    SELECT *, 60 // cadence AS size,
           row_number() OVER (PARTITION BY collection_id, partition_month ORDER BY scan_time) - 1 AS number
    FROM scan_times
)
