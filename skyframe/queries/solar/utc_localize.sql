-- uses: stamped_readings
SELECT ss_id, period_mins, date, energy_wh, received_at, datetime_gmt, partition_month FROM stamped_readings
