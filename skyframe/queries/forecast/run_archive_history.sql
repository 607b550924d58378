SELECT model, init_time, delivery, dense_rank() OVER (ORDER BY delivery) AS commit_no,
       delivery = max(delivery) OVER (PARTITION BY model, init_time) AS current,
       count(*) AS n_rows, count(DISTINCT step_hours) AS n_steps
FROM nwp_fields
GROUP BY model, init_time, delivery
