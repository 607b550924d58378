-- uses: products, image_pixels
-- The pixels of catalogued products, with the place where their line of sight meets the ellipsoid.
SELECT image_pixels.*, 6378169.0::DOUBLE AS a, pow(a / 6356583.8, 2) AS stretch, a + 35785831 AS orbit,
       tan(x / 35785831) AS east, tan(y / 35785831) / cos(x / 35785831) AS north,
       1 + east * east + north * north * stretch AS square,
       orbit * orbit - square * (orbit * orbit - a * a) AS discriminant,
       CASE WHEN discriminant >= 0 THEN (orbit - sqrt(discriminant)) / square END AS depth,
       fmod(degrees(atan2(depth * east, orbit - depth)) + sub_lon + 540, 360) - 180 AS longitude,
       degrees(atan2(stretch * depth * north, sqrt(pow(orbit - depth, 2) + pow(depth * east, 2)))) AS latitude
FROM image_pixels JOIN products USING (product_id)
