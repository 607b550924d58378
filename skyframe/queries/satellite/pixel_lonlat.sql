-- uses: located_pixels
SELECT product_id, y_idx, x_idx, longitude, latitude FROM located_pixels WHERE variable = 'IR_016'
