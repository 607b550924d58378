-- uses: image_scores
SELECT product_id, variable, n_pixels, n_missing, null_fraction, nulls_per_column, fails FROM image_scores
