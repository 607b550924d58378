-- uses: image_sizes, image_pixels
WITH known AS (SELECT product_id, variable, y_idx, x_idx, value::DOUBLE AS value FROM image_pixels
    WHERE isfinite(value))
SELECT product_id, variable, height, width, avg(abs(here.value - beside.value)) AS x_roughness,
       avg(abs(here.value - beneath.value)) AS y_roughness
FROM image_sizes
LEFT JOIN known here USING (product_id, variable)
LEFT JOIN (SELECT * REPLACE (x_idx - 1 AS x_idx) FROM known) beside USING (product_id, variable, y_idx, x_idx)
LEFT JOIN (SELECT * REPLACE (y_idx - 1 AS y_idx) FROM known) beneath USING (product_id, variable, y_idx, x_idx)
GROUP BY ALL
