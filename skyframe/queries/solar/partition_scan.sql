-- uses: dated_readings
SELECT ss_id, datetime_gmt, energy_wh, received_at, partition_month
FROM dated_readings
WHERE period_mins = 30
  AND datetime_gmt >= TIMESTAMP '2024-01-01 06:00:00' AND datetime_gmt < TIMESTAMP '2024-07-01 12:00:00'
