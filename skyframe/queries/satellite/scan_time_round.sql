-- uses: products
SELECT product_id, sensing_end, scan_time, partition_month FROM products
