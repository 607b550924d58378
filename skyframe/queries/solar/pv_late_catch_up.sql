-- uses: owned_readings
SELECT ss_id, period_mins, date, energy_wh, received_at, datetime_gmt, partition_month,
       received_at >= TIMESTAMP '2024-07-01 18:00:00' AS late
FROM owned_readings
QUALIFY NOT bool_and(late) OVER (PARTITION BY period_mins, partition_month)
