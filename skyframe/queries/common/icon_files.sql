-- The distinct files that each ICON request wants.
WITH stepped AS (
    SELECT * FROM (SELECT *, unnest(steps) AS step FROM build_requests)
    WHERE job IN ('icon_eu', 'icon_global') AND step >= 0
      AND start_at IS NOT NULL AND base_url IS NOT NULL AND folder IS NOT NULL
), forecasts AS (
    SELECT request_id, job, 'single-level' AS kind, entry AS variable, step AS step_hours, NULL::INT AS level
    FROM (SELECT *, unnest(variables) AS entry FROM stepped) WHERE entry <> ''
    UNION
    SELECT request_id, job, 'pressure-level', split_part(entry, '@', 1), step, hpa
    FROM (SELECT *, try_cast(split_part(entry, '@', 2) AS INT) AS hpa
          FROM (SELECT *, unnest(level_variables) AS entry FROM stepped))
    WHERE regexp_full_match(entry, '[^@]+@\d+') AND hpa > 0
), fields AS (
    SELECT * FROM forecasts
    UNION
    SELECT request_id, job, 'time-invariant', unnest(['clat', 'clon']), NULL, NULL
    FROM forecasts WHERE job = 'icon_global'
)
SELECT request_id, kind, variable, step_hours, level,
       concat_ws('_', if(job = 'icon_eu', 'icon-eu_europe_regular-lat-lon', 'icon_global_icosahedral'), kind,
                 strftime(start_at, '%Y%m%d%H'), printf('%03d', step_hours), level, upper(variable)) || '.grib2'
                  AS name,
       concat_ws('/', base_url, if(job = 'icon_eu', 'icon-eu', 'icon'), 'grib', strftime(start_at, '%H'), variable,
                 name || '.bz2') AS url,
       folder || '/' || name AS target
FROM fields JOIN build_requests USING (request_id, job)
