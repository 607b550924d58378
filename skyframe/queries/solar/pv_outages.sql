-- uses: settled_slots
SELECT *, datediff('minute', gap_start, gap_end) // period_mins AS n_missing
FROM (
    SELECT ss_id, period_mins, slot_start + to_minutes(period_mins) AS gap_start,
           lead(slot_start) OVER (PARTITION BY ss_id, period_mins ORDER BY slot_start) AS gap_end
    FROM settled_slots
)
WHERE gap_end > gap_start
