-- uses: products
SELECT request_id, product_id, sensing_start,
       (row_number() OVER (PARTITION BY request_id ORDER BY sensing_start, product_id))::INT AS position,
       (count(*) OVER (PARTITION BY request_id))::INT AS n_results
FROM build_requests JOIN products USING (collection_id)
WHERE job = 'sat' AND start_at <= sensing_start AND sensing_start < end_at
