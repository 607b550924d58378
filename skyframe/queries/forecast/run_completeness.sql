WITH present AS (
    SELECT DISTINCT model, init_time, step_hours, member, variable, level_type, level, step_type, true AS has
    FROM nwp_fields WHERE isfinite(value)
)
SELECT model, init_time, count(variable) AS n_expected, count(has) AS n_present,
       coalesce(list(DISTINCT variable ORDER BY variable) FILTER (has IS NULL AND variable IS NOT NULL), [])
           AS short_variables,
       coalesce(list(DISTINCT step_hours ORDER BY step_hours) FILTER (has IS NULL AND variable IS NOT NULL), [])
           AS short_steps
FROM (SELECT DISTINCT model, init_time FROM nwp_fields)
LEFT JOIN (SELECT DISTINCT * EXCLUDE (init_time, has) FROM present) USING (model)
LEFT JOIN present USING (model, init_time, step_hours, member, variable, level_type, level, step_type)
GROUP BY model, init_time
