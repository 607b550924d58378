-- uses: fetch_outcomes
SELECT request_id, count_if(outcome = 'skipped')::INT AS n_skipped, count_if(outcome = 'fetched')::INT AS n_fetched,
       count_if(outcome = 'failed')::INT AS n_failed,
       coalesce(string_agg(target, ', ' ORDER BY mention) FILTER (outcome <> 'failed'), '') AS files,
       sum(coalesce(listed_bytes, served_bytes, 0))::BIGINT AS partition_size, bool_or(outcome <> 'failed') AS ok
FROM cams_files JOIN fetch_outcomes USING (request_id, url, target)
GROUP BY request_id
