-- uses: dated_readings
SELECT * FROM pv_readings r
WHERE EXISTS (SELECT 1 FROM pv_systems s WHERE s.owner_name = 'Passiv' AND s.ss_id IS NOT DISTINCT FROM r.ss_id)
  AND NOT EXISTS (SELECT 1 FROM dated_readings d WHERE d.date = r.date)
