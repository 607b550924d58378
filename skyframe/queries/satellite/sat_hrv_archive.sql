-- uses: normalised_lines
SELECT collection_id, scan_time, variable, y_idx, product_id, y AS y_geostationary, pixels, partition_month
FROM normalised_lines
WHERE channel_group = 'hrv'
