WITH patterns(kind, pattern) AS (
    VALUES ('step', 'gfs\.0p25\.(\d{10})\.f(\d{3})()()'),
           ('single-level', 'ICON_single-level_(\d{10})_(\d{3})()_(.+)'),
           ('pressure-level', 'ICON_pressure-level_(\d{10})_(\d{3})_(\d{1,4})_(.+)'),
           ('time-invariant', 'ICON_time-invariant_(\d{10})()()_(.+)')
), matched AS (
    SELECT *, split_part(path, '/', -1) AS name,
           '(?s)^' || replace(pattern, 'ICON', '(?:icon-eu_europe_regular-lat-lon|icon_global_icosahedral)')
               || '\.grib2$' AS regex
    FROM stored_files, patterns
    WHERE ends_with(path, '.grib2') AND regexp_matches(name, regex)
)
SELECT path, CASE WHEN kind = 'step' THEN 'gfs' WHEN name LIKE 'icon-eu%'
     THEN 'icon_eu' ELSE 'icon_global' END AS model,
       kind, try_strptime(regexp_extract(name, regex, 1), '%Y%m%d%H') AS init_time,
       try_cast(regexp_extract(name, regex, 2) AS INT) AS step_hours,
       try_cast(regexp_extract(name, regex, 3) AS INT) AS level,
       nullif(lower(regexp_extract(name, regex, 4)), '') AS variable, n_bytes
FROM matched
WHERE init_time IS NOT NULL
