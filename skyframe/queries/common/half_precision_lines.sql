-- uses: image_lines
-- The lines of listed channels, rescaled and rounded to the 11 significant bits of half precision.
SELECT product_id, channel_group, variable, y_idx, y,
       list_transform(
           list_transform(pixels, lambda p: CASE WHEN NOT isnan(p) THEN
               least(greatest((p::DOUBLE - minimum) / (maximum - minimum), 0), 1)::FLOAT::DOUBLE END),
           lambda v: (round_even(v / pow(2, floor(log2(greatest(v, pow(2, -14)))) - 10), 0)
                      * pow(2, floor(log2(greatest(v, pow(2, -14)))) - 10))::FLOAT) AS pixels
FROM image_lines JOIN sat_channels USING (variable)
