-- Each image line once.
SELECT DISTINCT ON (product_id, variable, y_idx) * FROM sat_lines
