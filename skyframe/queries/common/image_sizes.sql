-- The dense rectangle of each image.
SELECT product_id, variable, max(y_idx) + 1 AS height, max(len(pixels))::INT AS width FROM sat_lines GROUP BY ALL
