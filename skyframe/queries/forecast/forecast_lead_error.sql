WITH points AS (
    SELECT model, variable, level_type, level, cell_id, step_hours, init_time + to_hours(step_hours) AS valid_time,
           min(value)::DOUBLE AS only_value
    FROM nwp_fields
    WHERE member = 0 AND step_type = 'instant' AND isfinite(value)
    GROUP BY ALL
    HAVING count(DISTINCT value) = 1
), pairs AS (
    SELECT forecast.*, forecast.only_value - analysis.only_value AS error
    FROM points forecast JOIN points analysis USING (model, variable, level_type, level, cell_id, valid_time)
    WHERE forecast.step_hours > 0 AND analysis.step_hours = 0
)
SELECT model, variable, level_type, level, step_hours, count(*) AS n_pairs, avg(error) AS bias, avg(abs(error)) AS mae,
       sqrt(avg(error * error)) AS rmse
FROM pairs
GROUP BY ALL
