-- uses: dated_readings
-- The energy that counts in each slot of each system: that of the last correction.
SELECT ss_id, period_mins, time_bucket(to_minutes(period_mins), datetime_gmt) AS slot_start, count(*) AS n_rows,
       first(energy_wh ORDER BY received_at DESC, energy_wh DESC) AS energy_wh
FROM dated_readings
WHERE ss_id IS NOT NULL AND period_mins IN (5, 30) AND isfinite(energy_wh)
GROUP BY ALL
