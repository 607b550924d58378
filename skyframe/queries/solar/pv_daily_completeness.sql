-- uses: settled_slots
SELECT ss_id, period_mins, slot_start::DATE AS day, sum(n_rows)::BIGINT AS n_rows, count(*)::INT AS n_slots,
       count(*) / (1440 / period_mins) AS completeness, sum(energy_wh) AS total_wh
FROM settled_slots
GROUP BY ss_id, period_mins, day
