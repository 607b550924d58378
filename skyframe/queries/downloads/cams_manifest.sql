-- uses: cams_files
SELECT request_id, variable, target, strftime(start_at, '%Y-%m-%d/') || strftime(end_at, '%Y-%m-%d') AS date_range,
       'forecast' AS request_type, '00:00' AS run_time, 'ensemble' AS model, 'netcdf_zip' AS data_format,
       range(97)::VARCHAR[] AS leadtime_hours, ['0', '50', '250', '500', '1000', '3000', '5000'] AS levels
FROM cams_files
