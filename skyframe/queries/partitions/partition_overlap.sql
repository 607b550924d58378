-- uses: calendar_windows
SELECT request_id, window_start, window_end, w.dataset AS source_dataset,
       start_at <= window_start AND window_end <= end_at AS wholly_inside
FROM build_requests r
JOIN calendar_windows w
  ON w.dataset = regexp_replace(r.dataset, '_yearly$', '_monthly') AND window_start < end_at AND start_at < window_end
WHERE start_at < end_at
