-- uses: image_lines
SELECT product_id, variable, y_idx,
       list_transform(pixels[:5548], lambda p: CASE WHEN NOT isnan(p) THEN p END) AS pixels,
       (len(l.pixels) - kept)::INT AS n_dropped, CASE WHEN kept > 0 THEN x_first + (kept - 1) * x_step END AS x_last
FROM (SELECT *, least(len(pixels), 5548) AS kept FROM image_lines) l
