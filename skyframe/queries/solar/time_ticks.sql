-- uses: request_slots
SELECT request_id, slot_start, slot_start + to_minutes(period_mins) AS slot_end FROM request_slots
