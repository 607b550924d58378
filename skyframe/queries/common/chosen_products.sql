-- uses: products
-- The product that is archived for each scan.
SELECT * FROM products
WHERE len(data_files) = 1
QUALIFY row_number() OVER (PARTITION BY collection_id, scan_time ORDER BY sensing_start, product_id) = 1
