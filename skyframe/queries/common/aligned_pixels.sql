-- uses: image_pixels
-- Every low-resolution channel at every position that any of them has.
SELECT product_id, y_idx, x_idx, variable, ordinal, value
FROM (SELECT DISTINCT product_id, channel_group, y_idx, x_idx FROM image_pixels JOIN sat_channels USING (variable))
JOIN sat_channels USING (channel_group)
LEFT JOIN image_pixels USING (product_id, variable, y_idx, x_idx)
WHERE channel_group = 'nonhrv'
