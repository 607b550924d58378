-- uses: icon_files, gfs_files, cams_files
-- What becomes of every wanted file, with its listed size and its first good try.
SELECT request_id, url, target, listed.n_bytes AS listed_bytes, served.attempt, served.n_bytes AS served_bytes,
       CASE WHEN listed.path IS NOT NULL
                 OR ends_with(url, '.bz2') AND target || '.bz2' IN (SELECT path FROM stored_files) THEN 'skipped'
            WHEN served.attempt IS NOT NULL THEN 'fetched'
            ELSE 'failed' END AS outcome
FROM (
    SELECT request_id, url, target FROM icon_files
    UNION SELECT request_id, url, target FROM gfs_files
    UNION SELECT request_id, url, target FROM cams_files
)
LEFT JOIN stored_files listed ON listed.path = target
LEFT JOIN (
    SELECT url, min(attempt) AS attempt, arg_min(octet_length(content), attempt) AS n_bytes
    FROM provider_files WHERE attempt <= 5 AND status = 200 AND content IS NOT NULL GROUP BY url
) served USING (url)
