-- uses: settled_slots
SELECT coarse.ss_id, coarse.slot_start AS half_hour, coarse.energy_wh AS wh_30min, count(*)::INT AS n_5min,
       sum(fine.energy_wh) AS wh_5min,
       CASE WHEN count(*) = 6 THEN round(abs(coarse.energy_wh - sum(fine.energy_wh)), 3) <= 1 END AS agrees
FROM settled_slots coarse
JOIN settled_slots fine
  ON fine.ss_id = coarse.ss_id AND time_bucket(INTERVAL 30 MINUTE, fine.slot_start) = coarse.slot_start
WHERE coarse.period_mins = 30 AND fine.period_mins = 5
GROUP BY coarse.ss_id, coarse.slot_start, coarse.energy_wh
