SELECT path,
       try_strptime(regexp_extract(split_part(split_part(path, '/', -1), '.', 1), '\d{14}$'), '%Y%m%d%H%M%S')
            AS file_time,
       date_trunc('month', file_time)::DATE AS file_month
FROM stored_files
WHERE ends_with(path, '.nat')
