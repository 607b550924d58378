SELECT nwp_fields.*, latitude, longitude FROM nwp_fields LEFT JOIN grid_cells USING (cell_id)
