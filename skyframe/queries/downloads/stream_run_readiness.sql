SELECT folder, init_time, len(steps)::INT AS n_steps,
       list_filter(range(0, 84, 3), lambda step: NOT list_contains(steps, step))::INT[] AS missing_steps,
       CASE WHEN len(steps) = 28 THEN last_modified END AS ready_at
FROM (
    SELECT part.folder, try_strptime(part.run, '%Y%m%d%H') AS init_time, list(part.step::INT) AS steps,
           max(modified_at) AS last_modified
    FROM (
        SELECT *, regexp_extract(path, '(?s)^(.*)/gfs\.0p25\.(\d{10})\.f(\d{3})\.grib2$', ['folder', 'run', 'step'])
             AS part
        FROM stored_files
    )
    WHERE n_bytes > 0 AND list_contains(range(0, 84, 3), try_cast(part.step AS INT))
    GROUP BY ALL
)
WHERE init_time IS NOT NULL
