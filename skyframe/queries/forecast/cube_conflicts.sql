SELECT model, init_time, step_hours, member, variable, level_type, level, step_type, cell_id,
       count(DISTINCT value)::INT AS n_values, min(value) AS min_value, max(value) AS max_value,
       bool_or(value <> least_of_delivery) AS within_delivery
FROM (
    SELECT *, min(value) OVER (
        PARTITION BY model, init_time, step_hours, member, variable, level_type, level, step_type, cell_id, delivery
    ) AS least_of_delivery
    FROM nwp_fields WHERE isfinite(value)
)
GROUP BY ALL
HAVING n_values > 1
