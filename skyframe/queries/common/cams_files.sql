-- The distinct files that each air-quality request wants.
SELECT DISTINCT request_id, variable, start_at, end_at, list_position(variables, variable) AS mention,
       strftime(start_at, '%Y%m%d-') || strftime(end_at, '%Y%m%d_') || variable || '.nc.zip' AS name,
       base_url || '/' || name AS url, folder || '/raw/' || name AS target
FROM (SELECT *, unnest(variables) AS variable FROM build_requests)
WHERE job = 'cams' AND variable <> ''
  AND start_at IS NOT NULL AND end_at IS NOT NULL AND base_url IS NOT NULL AND folder IS NOT NULL
