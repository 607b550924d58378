SELECT regexp_extract(url, '://([^/]*)', 1) AS host, date_trunc('hour', served_at) AS hour_start, count(*) AS n_tries,
       count(*) FILTER (attempt > 1) AS n_retries,
       count(*) FILTER (status IS DISTINCT FROM 200 OR content IS NULL) AS n_failed,
       coalesce(sum(octet_length(content)) FILTER (status = 200), 0)::BIGINT AS n_bytes
FROM provider_files
GROUP BY ALL
