-- The 28 files that each GFS request wants.
SELECT request_id, step_hours, printf('gfs.0p25.%s.f%03d.grib2', strftime(start_at, '%Y%m%d%H'), step_hours) AS name,
       base_url || strftime(start_at, '/%Y/%Y%m%d/') || name AS url, folder || '/' || name AS target
FROM (SELECT *, unnest(range(0, 84, 3))::INT AS step_hours FROM build_requests)
WHERE job = 'gfs' AND start_at IS NOT NULL AND base_url IS NOT NULL AND folder IS NOT NULL
