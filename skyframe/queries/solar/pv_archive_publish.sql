-- uses: owned_readings
SELECT unnest([strftime(partition_month, '%Y/%m/%Y%m_'), strftime(partition_month, '%Y/%Y_')])
           || period_mins || 'min.parquet' AS path,
       unnest(['month', 'year']) AS kind, ss_id, period_mins, date, energy_wh, received_at, datetime_gmt
FROM owned_readings
