-- uses: calendar_windows
SELECT request_id, r.dataset, window_start, window_end
FROM build_requests r
LEFT JOIN calendar_windows w ON w.dataset = r.dataset AND window_start <= start_at AND start_at < window_end
WHERE start_at IS NOT NULL AND r.dataset IN (SELECT dataset FROM datasets)
