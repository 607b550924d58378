-- uses: dated_readings
SELECT period_mins, partition_month, count(*) AS n_readings,
       count(*) FILTER (received_at >= partition_month + INTERVAL '1 month 12 hours') AS n_after_close,
       count(*) FILTER (received_at >= partition_month + INTERVAL '2 months 12 hours') AS n_after_lag,
       floor(max(epoch_us(received_at) - epoch_us(datetime_gmt)) / 1000000)::BIGINT AS max_delay_seconds
FROM dated_readings
GROUP BY ALL
