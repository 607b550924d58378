-- uses: request_slots, judged_replies
SELECT request_id, slot_start, if(outcome IS NULL, 'unanswered', 'failed') AS reason,
       coalesce(n_replies, 0)::INT AS n_replies, status AS last_status
FROM request_slots
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY request_id, slot_start) AS n_replies
    FROM judged_replies
    QUALIFY row_number() OVER (PARTITION BY request_id, slot_start ORDER BY attempt DESC, response_id DESC) = 1
) USING (request_id, slot_start)
WHERE outcome IS DISTINCT FROM 'ok'
