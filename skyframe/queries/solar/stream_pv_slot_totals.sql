-- uses: settled_slots
SELECT period_mins, slot_start, count(*) AS n_systems, sum(energy_wh) AS total_wh FROM settled_slots GROUP BY ALL
