-- uses: archive_files, due_windows
SELECT root, dataset, window_start, window_end, if(count(name) > 0, 'unfinished', 'absent') AS reason
FROM (SELECT DISTINCT root, dataset FROM archive_files)
JOIN (SELECT *, window_start::DATE AS window_day FROM due_windows) USING (dataset)
LEFT JOIN archive_files USING (root, dataset, window_day)
GROUP BY root, dataset, window_start, window_end
HAVING count(*) FILTER (ends_with(name, '.parquet') AND n_bytes > 0) = 0
