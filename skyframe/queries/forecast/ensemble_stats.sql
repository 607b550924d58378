SELECT model, init_time, step_hours, variable, level_type, level, step_type, cell_id, count(agreed)::INT AS n_members,
       avg(agreed) AS mean, stddev_pop(agreed) AS std
FROM (
    SELECT model, init_time, step_hours, member, variable, level_type, level, step_type, cell_id,
           CASE WHEN count(DISTINCT value) FILTER (isfinite(value)) = 1
                THEN (min(value) FILTER (isfinite(value)))::DOUBLE END AS agreed
    FROM (SELECT * FROM nwp_fields QUALIFY delivery = max(delivery) OVER (PARTITION BY model, init_time))
    WHERE member > 0
    GROUP BY ALL
)
GROUP BY ALL
