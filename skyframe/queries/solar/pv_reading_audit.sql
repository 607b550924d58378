-- uses: stamped_readings
SELECT received_at::DATE AS received_day, period_mins,
       CASE WHEN ss_id IS NULL THEN 'no_id'
            WHEN listed IS NULL THEN 'unknown_system'
            WHEN datetime_gmt IS NULL THEN 'bad_date'
            WHEN period_mins NOT IN (5, 30) THEN 'off_slot'
            WHEN minute(datetime_gmt) % period_mins <> 0 OR second(datetime_gmt) <> 0 THEN 'off_slot'
            WHEN energy_wh IS NULL OR NOT isfinite(energy_wh) THEN 'missing_value'
            WHEN energy_wh < 0 THEN 'negative'
            WHEN energy_wh * 60 > kwp * 1000 * period_mins THEN 'over_capacity'
            ELSE 'ok' END AS verdict,
       count(*) AS n_rows, count(DISTINCT ss_id) AS n_systems
FROM stamped_readings
LEFT JOIN (
    SELECT ss_id, true AS listed, max(kwp) FILTER (isfinite(kwp) AND kwp > 0) AS kwp FROM pv_systems GROUP BY ss_id
) USING (ss_id)
GROUP BY ALL
