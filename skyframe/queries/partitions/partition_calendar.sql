-- uses: due_windows
SELECT dataset, window_start, window_end, window_no FROM due_windows
