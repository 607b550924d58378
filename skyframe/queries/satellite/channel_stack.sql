-- uses: aligned_pixels
SELECT product_id, y_idx, x_idx, list(value ORDER BY ordinal, variable) AS channel_values
FROM aligned_pixels GROUP BY ALL
