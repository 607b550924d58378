SELECT * FROM pv_systems WHERE owner_name = 'Passiv'
