-- uses: image_lines
SELECT variable, date_trunc('hour', acq_time) AS hour_start, count(*) AS n_lines, sum(len(pixels))::BIGINT AS n_pixels,
       sum(len(list_filter(pixels, lambda p: p IS NULL OR isnan(p))))::BIGINT AS n_missing,
       n_missing * 20 > n_pixels AS alert
FROM image_lines
WHERE acq_time IS NOT NULL AND len(pixels) > 0
GROUP BY variable, hour_start
