-- uses: products
SELECT request_id, wanted_time, count(product_id)::INT AS n_products,
       first(product_id ORDER BY abs(epoch_us(sensing_start) - epoch_us(wanted_time)), product_id) AS nearest_product_id
FROM (
    SELECT *, to_minutes(period_mins) AS period, unnest(range(start_at, end_at, to_minutes(period_mins))) AS wanted_time
    FROM build_requests WHERE job = 'sat' AND start_at < end_at AND period_mins > 0
) w
LEFT JOIN products p
  ON p.collection_id = w.collection_id AND sensing_start >= wanted_time - period
       AND sensing_start < wanted_time + period
GROUP BY request_id, wanted_time
