-- uses: products
-- The distinct scan times of each collection, with its cadence in minutes.
SELECT DISTINCT collection_id, scan_time, partition_month,
       if(bool_or(satellite = 'seviri') OVER (PARTITION BY collection_id), 5, 15) AS cadence
FROM products
