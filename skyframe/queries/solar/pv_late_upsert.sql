-- uses: dated_readings
SELECT ss_id, period_mins, datetime_gmt, energy_wh, received_at, partition_month
FROM dated_readings
WHERE ss_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY ss_id, period_mins, datetime_gmt ORDER BY received_at DESC, energy_wh DESC NULLS LAST) = 1
