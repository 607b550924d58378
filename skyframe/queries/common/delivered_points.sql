-- The points of each run's last delivery, for every dataset whose area holds them, with their one finite value.
SELECT dataset, summarised, init_time, step_hours, member, variable, level_type, level, step_type, cell_id,
       latitude, longitude,
       CASE WHEN count(DISTINCT value) FILTER (isfinite(value)) = 1
            THEN min(value) FILTER (isfinite(value)) END AS value,
       date_trunc('month', init_time)::DATE AS partition_month
FROM (SELECT * FROM nwp_fields QUALIFY delivery = max(delivery) OVER (PARTITION BY model, init_time))
JOIN grid_cells USING (cell_id)
JOIN datasets USING (model)
WHERE longitude BETWEEN coalesce(min_lon, -999) AND coalesce(max_lon, 999)
  AND latitude BETWEEN coalesce(min_lat, -999) AND coalesce(max_lat, 999)
GROUP BY ALL
