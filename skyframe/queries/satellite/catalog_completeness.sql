SELECT request_id, (epoch_us(end_at) - epoch_us(start_at)) // (period_mins * 60000000::BIGINT) AS n_expected,
       count(DISTINCT product_id) AS n_found, n_found / nullif(n_expected, 0) AS found_share
FROM build_requests r
LEFT JOIN sat_products p ON p.collection_id = r.collection_id AND start_at <= sensing_start AND sensing_start < end_at
WHERE job = 'sat' AND start_at < end_at AND period_mins > 0
GROUP BY request_id, n_expected
