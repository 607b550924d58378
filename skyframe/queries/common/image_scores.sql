-- uses: image_pixels
-- Each image's missing pixels inside the quality region.
SELECT product_id, variable, count(*) AS n_pixels, count(*) - count(value) AS n_missing,
       n_missing / n_pixels AS null_fraction, n_missing / count(DISTINCT x_idx) AS nulls_per_column,
       n_missing * 20 > n_pixels AS fails
FROM image_pixels
WHERE in_region
GROUP BY product_id, variable
