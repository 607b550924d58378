WITH points AS (
    SELECT model, init_time, delivery, step_hours, member, variable, level_type, level, step_type, cell_id,
           CASE WHEN count(DISTINCT value) FILTER (isfinite(value)) = 1
                THEN min(value) FILTER (isfinite(value)) END::DOUBLE AS value
    FROM nwp_fields
    GROUP BY ALL
), reissues AS (
    SELECT *, lag(delivery) OVER (PARTITION BY model, init_time ORDER BY delivery) AS replaced
    FROM (SELECT DISTINCT model, init_time, delivery FROM nwp_fields)
    QUALIFY replaced IS NOT NULL
), earlier AS (
    SELECT p.* EXCLUDE (delivery, value), r.delivery, replaced, value AS old_value, true AS was
    FROM points p JOIN reissues r ON p.model = r.model AND p.init_time = r.init_time AND p.delivery = r.replaced
), later AS (
    SELECT * EXCLUDE (value), value AS new_value, true AS stays
    FROM points JOIN reissues USING (model, init_time, delivery)
)
SELECT model, init_time, delivery, replaced, variable,
       count(*) FILTER (was IS NULL) AS n_added, count(*) FILTER (stays IS NULL) AS n_dropped,
       count(*) FILTER (was AND stays AND old_value IS DISTINCT FROM new_value) AS n_changed,
       count(*) FILTER (was AND stays AND old_value IS NOT DISTINCT FROM new_value) AS n_unchanged,
       max(abs(new_value - old_value)) AS max_change
FROM earlier FULL JOIN later
USING (model, init_time, delivery, replaced, step_hours, member, variable, level_type, level, step_type, cell_id)
GROUP BY ALL
