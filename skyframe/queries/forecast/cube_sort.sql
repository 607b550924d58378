SELECT *, (dense_rank() OVER (run ORDER BY step_hours) - 1)::INT AS step_idx,
       (dense_rank() OVER (run ORDER BY level) - 1)::INT AS level_idx,
       row_number() OVER (run ORDER BY step_hours, level, variable, cell_id) - 1 AS position
FROM (
    SELECT model, init_time, step_hours, level, variable, cell_id,
           CASE WHEN count(DISTINCT value) FILTER (isfinite(value)) = 1
                THEN min(value) FILTER (isfinite(value)) END AS value
    FROM nwp_fields
    WHERE level_type = 'isobaricInhPa' AND step_type = 'instant' AND member = 0
    GROUP BY ALL
)
WINDOW run AS (PARTITION BY model, init_time)
