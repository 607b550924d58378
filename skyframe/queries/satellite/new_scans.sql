-- uses: chosen_products
SELECT collection_id, scan_time, product_id, data_files[1] AS data_file
FROM chosen_products
ANTI JOIN (SELECT * FROM products SEMI JOIN sat_lines USING (product_id)) USING (collection_id, scan_time)
