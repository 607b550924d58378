-- uses: owned_readings
SELECT year(partition_month)::INT AS partition_year, partition_month, period_mins, ss_id, datetime_gmt, energy_wh
FROM owned_readings
