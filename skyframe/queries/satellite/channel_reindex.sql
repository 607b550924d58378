-- uses: aligned_pixels
SELECT product_id, y_idx, x_idx, variable, value FROM aligned_pixels
