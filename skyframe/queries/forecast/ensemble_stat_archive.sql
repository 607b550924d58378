-- uses: delivered_points
SELECT dataset, init_time, step_hours, variable, level_type, level, step_type, cell_id, count(value)::INT AS n_members,
       avg(value::DOUBLE) AS mean, stddev_pop(value::DOUBLE) AS std, partition_month
FROM delivered_points
WHERE summarised
GROUP BY ALL
