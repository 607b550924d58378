-- Each catalogued product once, with its scan time, month and data files.
SELECT DISTINCT ON (product_id) *,
       make_timestamp(round_even(epoch_us(sensing_end) / 300000000, 0)::BIGINT * 300000000) AS scan_time,
       date_trunc('month', scan_time)::DATE AS partition_month,
       list_filter(coalesce(entries, []), lambda entry: ends_with(entry, '.nat')) AS data_files
FROM sat_products
