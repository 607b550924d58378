-- uses: dated_readings
SELECT * FROM dated_readings r
WHERE EXISTS (SELECT 1 FROM pv_systems s WHERE s.owner_name = 'Passiv' AND s.ss_id IS NOT DISTINCT FROM r.ss_id)
