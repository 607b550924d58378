-- uses: fetch_outcomes
SELECT request_id, url, target, outcome, CASE WHEN outcome = 'fetched' THEN attempt END AS attempt,
       CASE WHEN outcome = 'fetched' THEN served_bytes END AS n_bytes
FROM fetch_outcomes
