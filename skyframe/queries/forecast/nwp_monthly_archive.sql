-- uses: delivered_points
SELECT * EXCLUDE (summarised) FROM delivered_points WHERE NOT summarised
