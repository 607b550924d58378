-- uses: image_sizes, image_pixels
SELECT product_id, variable, y_idx // 8 AS tile_y, x_idx // 8 AS tile_x, count(DISTINCT y_idx)::INT AS n_rows,
       count(DISTINCT x_idx)::INT AS n_cols, list(value ORDER BY y_idx, x_idx) AS pixels
FROM (SELECT *, unnest(range(width))::INT AS x_idx
    FROM (SELECT *, unnest(range(height))::INT AS y_idx FROM image_sizes))
LEFT JOIN image_pixels USING (product_id, variable, y_idx, x_idx)
GROUP BY ALL
