-- uses: located_pixels
SELECT product_id, variable, y_idx, x_idx, value
FROM image_pixels
JOIN (
    SELECT product_id, variable, min(y_idx) AS min_y, max(y_idx) AS max_y, min(x_idx) AS min_x, max(x_idx) AS max_x
    FROM located_pixels WHERE longitude BETWEEN -16 AND 10 AND latitude BETWEEN 45 AND 62 GROUP BY ALL
) USING (product_id, variable)
WHERE y_idx BETWEEN min_y AND max_y AND x_idx BETWEEN min_x AND max_x
