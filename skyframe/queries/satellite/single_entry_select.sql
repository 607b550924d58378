-- uses: products
SELECT product_id, len(data_files)::INT AS n_data_files, n_data_files = 1 AS accepted,
       CASE WHEN accepted THEN data_files[1] END AS data_file
FROM products
