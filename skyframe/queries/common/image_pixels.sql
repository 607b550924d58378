-- uses: image_lines
-- A row per pixel, with null for a missing value.
SELECT product_id, variable, y_idx, x_idx, y, x_first + x_idx * x_step AS x, x_step,
       CASE WHEN NOT isnan(pixel) THEN pixel END AS value,
       x BETWEEN -996133.85 AND -480064.6 AND y BETWEEN 4512606.3 AND 5058679.8 AS in_region
FROM (SELECT * EXCLUDE (pixels), unnest(pixels) AS pixel, unnest(range(len(pixels)))::INT AS x_idx FROM image_lines)
