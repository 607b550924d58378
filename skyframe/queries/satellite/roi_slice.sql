-- uses: image_pixels
SELECT product_id, variable, y_idx, x_idx, y AS y_geostationary, x AS x_geostationary, value
FROM image_pixels
WHERE in_region
