SELECT date_trunc('month', received_at)::DATE AS received_month, ss_id, count(*) AS n_estimate,
       (sum(count(*)) OVER (PARTITION BY received_month))::BIGINT AS n_total
FROM pv_readings
WHERE ss_id IS NOT NULL
GROUP BY received_month, ss_id
QUALIFY n_estimate * 100 >= n_total
