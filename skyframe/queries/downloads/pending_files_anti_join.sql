-- uses: fetch_outcomes
SELECT request_id, url, target FROM fetch_outcomes WHERE outcome <> 'skipped'
