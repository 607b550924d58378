-- uses: image_pixels
SELECT product_id, channel_group, axis, idx, min(place) AS coordinate, count(DISTINCT place) = 1 AS consistent
FROM (
    SELECT product_id, variable, 'y' AS axis, y_idx AS idx, y AS place FROM sat_lines
    UNION ALL SELECT product_id, variable, 'x', x_idx, x FROM image_pixels
)
JOIN sat_channels USING (variable)
GROUP BY ALL
