-- uses: chosen_products, half_precision_lines
-- The lines of archived products, as they are stored.
SELECT collection_id, scan_time, partition_month, half_precision_lines.*
FROM half_precision_lines JOIN chosen_products USING (product_id)
