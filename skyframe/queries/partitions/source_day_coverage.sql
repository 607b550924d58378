-- uses: dated_readings, products
SELECT day, coalesce(systems.n, 0) AS n_systems, coalesce(scans.n, 0) AS n_scans, coalesce(runs.n, 0) AS n_runs,
       n_systems > 0 AND n_scans > 0 AND n_runs > 0 AS all_sources
FROM (
    SELECT datetime_gmt::DATE AS day, count(DISTINCT ss_id) AS n
    FROM dated_readings WHERE ss_id IS NOT NULL AND isfinite(energy_wh) GROUP BY day
) systems
FULL JOIN (
    SELECT scan_time::DATE AS day, count(DISTINCT (collection_id, scan_time)) AS n
    FROM products WHERE product_id IN (SELECT product_id FROM sat_lines) GROUP BY day
) scans USING (day)
FULL JOIN (
    SELECT init_time::DATE AS day, count(DISTINCT (model, init_time)) AS n FROM nwp_fields
    WHERE isfinite(value) GROUP BY day
) runs USING (day)
