-- uses: image_pixels
SELECT variable, count(value) AS n_values, min(value) AS observed_min, max(value) AS observed_max,
       count(*) FILTER (value::DOUBLE < minimum) AS n_below, count(*) FILTER (value::DOUBLE > maximum) AS n_above
FROM sat_channels LEFT JOIN (SELECT * FROM image_pixels WHERE isfinite(value)) USING (variable)
GROUP BY variable
