-- uses: products, half_precision_lines
WITH chosen AS (
    SELECT * FROM (SELECT *, unnest([1, 2]) AS run_no FROM products WHERE len(data_files) = 1)
    WHERE run_no = 2 OR published_at <= sensing_end + INTERVAL 5 MINUTE
    QUALIFY row_number() OVER (PARTITION BY run_no, collection_id, scan_time ORDER BY sensing_start, product_id) = 1
), scans AS (
    SELECT * FROM chosen JOIN (
        SELECT DISTINCT product_id, channel_group FROM half_precision_lines
        WHERE len(pixels) > 0 OR channel_group = 'hrv') USING (product_id)
    QUALIFY run_no = min(run_no) OVER (PARTITION BY collection_id, channel_group, scan_time)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY collection_id, channel_group, partition_month
                                 ORDER BY run_no, scan_time)::INT - 1 AS time_index
    FROM scans
)
SELECT collection_id, placed.channel_group, partition_month, scan_time, variable, time_index, run_no, product_id,
       coalesce(sum(list_count(pixels)), 0)::BIGINT AS n_values, coalesce(sum(list_sum(pixels)), 0) AS value_sum
FROM placed JOIN sat_channels USING (channel_group) LEFT JOIN half_precision_lines USING (product_id, variable)
GROUP BY ALL
