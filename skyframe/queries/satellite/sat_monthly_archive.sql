-- uses: normalised_lines
WITH pixel_values AS (
    SELECT * EXCLUDE (pixels), unnest(pixels) AS value, unnest(range(len(pixels)))::INT AS x_idx
    FROM normalised_lines WHERE channel_group = 'nonhrv'
)
SELECT collection_id, scan_time, variable, y_idx, x_idx, product_id, value, partition_month
FROM (SELECT DISTINCT * EXCLUDE (variable, y, value) FROM pixel_values)
JOIN sat_channels USING (channel_group)
LEFT JOIN (SELECT product_id, variable, y_idx, x_idx, value FROM pixel_values)
     USING (product_id, variable, y_idx, x_idx)
