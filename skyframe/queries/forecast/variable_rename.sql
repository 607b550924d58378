-- uses: gfs_fields
SELECT * FROM gfs_fields
