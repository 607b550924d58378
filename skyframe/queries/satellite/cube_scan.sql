-- uses: products, image_pixels
SELECT product_id, variable, y_idx, x_idx, scan_time, y AS y_geostationary, x AS x_geostationary, value
FROM image_pixels JOIN products USING (product_id)
WHERE in_region AND variable IN ('VIS006', 'IR_108') AND year(scan_time) = 2024
