-- uses: products, image_lines
SELECT collection_id, scan_time, product_id,
       if(published_at < TIMESTAMP '2024-07-01' AND published_at <= sensing_end + INTERVAL 1 HOUR, 1, 2) AS batch_no,
       n_lines, n_pixels, partition_month
FROM products
JOIN (SELECT product_id, count(*) AS n_lines, sum(len(pixels))::BIGINT AS n_pixels FROM image_lines GROUP BY ALL)
    USING (product_id)
QUALIFY row_number() OVER (PARTITION BY collection_id, scan_time ORDER BY batch_no, sensing_start, product_id) = 1
