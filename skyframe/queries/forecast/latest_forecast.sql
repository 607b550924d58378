SELECT model, variable, level_type, level, cell_id, init_time + to_hours(step_hours) AS valid_time, init_time,
       step_hours, value
FROM nwp_fields
WHERE member = 0 AND step_type = 'instant' AND isfinite(value)
QUALIFY row_number() OVER (
    PARTITION BY model, variable, level_type, level, cell_id, valid_time
    ORDER BY init_time DESC, delivery DESC, received_at DESC, value DESC) = 1
