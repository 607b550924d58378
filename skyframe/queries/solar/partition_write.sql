-- uses: dated_readings
SELECT period_mins, partition_month, count(*) AS row_count,
       strftime(partition_month, '%Y/%m/%Y%m_') || period_mins || 'min.parquet' AS name
FROM dated_readings
WHERE received_at < TIMESTAMP '2024-07-01 18:00:00' OR partition_month >= DATE '2024-07-01'
GROUP BY ALL
