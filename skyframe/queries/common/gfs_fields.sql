-- GFS values on the three level types that are kept, under their names in the cube.
SELECT * FROM (
    SELECT * REPLACE (CASE level_type WHEN 'surface' THEN variable || '_surface_' || step_type
                                      WHEN 'heightAboveGround' THEN variable || '_' || step_type
                                      WHEN 'isobaricInhPa' THEN variable END AS variable)
    FROM nwp_fields WHERE model = 'gfs'
) WHERE variable <> 'unknown_surface_instant'
