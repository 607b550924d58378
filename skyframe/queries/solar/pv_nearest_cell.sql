WITH places AS (
    SELECT DISTINCT ON (ss_id) ss_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM pv_systems
    WHERE ss_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    ORDER BY ss_id, latitude, longitude
), tied AS (
    -- Brute force by the haversine formula, which only a test can afford.
    SELECT ss_id, cell_id,
           2 * 6371 * asin(least(1, sqrt(pow(sin((radians(latitude) - lat) / 2), 2)
               + cos(lat) * cos(radians(latitude)) * pow(sin((radians(longitude) - lon) / 2), 2)))) AS distance_km
    FROM places, grid_cells
    QUALIFY distance_km <= min(distance_km) OVER (PARTITION BY ss_id) + 1e-6
)
SELECT ss_id, min(cell_id) AS cell_id, arg_min(distance_km, cell_id) AS distance_km FROM tied GROUP BY ss_id
