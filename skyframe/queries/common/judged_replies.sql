-- The meter API's replies, each with its outcome.
SELECT *, CASE WHEN status IS DISTINCT FROM 200 THEN 'http_error'
               WHEN contains(body, 'Your api key is not valid') THEN 'invalid_key'
               WHEN contains(body, 'Your account does not give access') THEN 'no_access'
               WHEN contains(body, 'Missing user id') THEN 'missing_user_id'
               WHEN contains(body, 'Missing api key') THEN 'missing_key'
               WHEN body IS NULL OR regexp_full_match(body, '[\s\v\pZ]*') THEN 'empty'
               ELSE 'ok' END AS outcome
FROM pv_responses
