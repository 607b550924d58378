SELECT model, init_time, variable, delivery, count(*) AS n_rows, count(DISTINCT step_hours)::INT AS n_steps,
       count(*) FILTER (isfinite(value)) AS n_values, min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM (SELECT * FROM nwp_fields QUALIFY delivery = max(delivery) OVER (PARTITION BY model, init_time))
GROUP BY ALL
