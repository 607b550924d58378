-- The listed files that lie in the folder of an archive's window.
SELECT n_bytes, modified_at, part.root, part.dataset, part.name, try_strptime(part.day, '%Y%m%d')::DATE AS window_day
FROM (
    SELECT *, regexp_extract(path, '(?s)^(.*)/archive/([^/]+)/(\d{8})/([^/]+)$', ['root', 'dataset', 'day', 'name'])
         AS part
    FROM stored_files
)
WHERE window_day IS NOT NULL
