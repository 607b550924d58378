-- uses: icon_files
SELECT request_id, url, target, kind, variable, step_hours, level FROM icon_files
