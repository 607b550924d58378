-- uses: chosen_products, image_pixels
WITH regions AS (
    SELECT DISTINCT product_id, channel_group, y_idx, x_idx FROM image_pixels JOIN sat_channels USING (variable)
    WHERE in_region
), images AS (
    SELECT product_id, channel_group, variable, count(*) AS n_pixels, count(*) - count(value) AS n_missing,
           count(DISTINCT x_idx) AS n_columns
    FROM regions JOIN sat_channels USING (channel_group)
    LEFT JOIN image_pixels USING (product_id, variable, y_idx, x_idx)
    GROUP BY ALL
)
SELECT collection_id, channel_group, partition_month, count(*) AS n_images,
       count(*) FILTER (n_missing * 20 > n_pixels) AS n_failing, n_failing / n_images AS failing_share,
       count(*) FILTER (n_missing * 20 > n_columns) AS n_failing_per_column
FROM images JOIN chosen_products USING (product_id)
GROUP BY collection_id, channel_group, partition_month
