-- uses: archive_files
SELECT root, dataset, window_day, count(*) AS n_files, count(*) FILTER (n_bytes = 0) AS n_empty,
       sum(n_bytes)::BIGINT AS total_bytes, string_agg(name, ', ' ORDER BY name) AS files,
       max(modified_at) AS last_modified
FROM archive_files
WHERE ends_with(name, '.parquet')
GROUP BY ALL
