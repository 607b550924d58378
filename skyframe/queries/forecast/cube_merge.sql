-- uses: gfs_fields
SELECT init_time, step_hours, pressure_level, cell_id,
       max(value) FILTER (variable = 't_surface_instant') AS t_surface_instant,
       max(value) FILTER (variable = 'dswrf_surface_avg') AS dswrf_surface_avg,
       max(value) FILTER (variable = 'prate_surface_instant') AS prate_surface_instant,
       max(value) FILTER (variable = 'prate_surface_avg') AS prate_surface_avg,
       max(value) FILTER (variable = 't2m_instant') AS t2m_instant,
       max(value) FILTER (variable = 'u10_instant') AS u10_instant,
       max(value) FILTER (variable = 't') AS t,
       max(value) FILTER (variable = 'u') AS u,
       bool_or(n_values > 1) AS has_conflict
FROM (
    SELECT init_time, step_hours, if(level_type = 'isobaricInhPa', level, 0) AS pressure_level, cell_id, variable,
           count(DISTINCT value) FILTER (isfinite(value)) AS n_values,
           CASE WHEN count(DISTINCT value) FILTER (isfinite(value)) = 1
                THEN min(value) FILTER (isfinite(value)) END AS value
    FROM gfs_fields
    WHERE member = 0 AND variable IN ('t_surface_instant', 'dswrf_surface_avg', 'prate_surface_instant',
                                      'prate_surface_avg', 't2m_instant', 'u10_instant', 't', 'u')
    GROUP BY ALL
)
GROUP BY ALL
