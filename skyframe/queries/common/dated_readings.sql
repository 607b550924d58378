-- uses: stamped_readings
SELECT * FROM stamped_readings WHERE datetime_gmt IS NOT NULL
