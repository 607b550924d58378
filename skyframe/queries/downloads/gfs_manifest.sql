-- uses: gfs_files
SELECT request_id, url, target, step_hours FROM gfs_files
