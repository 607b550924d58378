-- uses: image_lines
SELECT product_id, variable, y_idx,
       list_transform(pixels, lambda p: CASE WHEN NOT isnan(p) THEN
           least(greatest((p::DOUBLE - minimum) / (maximum - minimum), 0), 1)::FLOAT END) AS pixels
FROM image_lines JOIN sat_channels USING (variable)
