-- uses: normalised_lines
SELECT collection_id, scan_time, variable, y_idx, product_id, pixels, partition_month FROM normalised_lines
