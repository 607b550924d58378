-- uses: icon_files
SELECT request_id, kind, variable, count(*)::INT AS n_wanted, count(path)::INT AS n_landed,
       coalesce(list(DISTINCT step_hours ORDER BY step_hours) FILTER (at_step = 0 AND step_hours IS NOT NULL), [])
           AS missing_steps
FROM (
    SELECT *, count(path) OVER (PARTITION BY request_id, kind, variable, step_hours) AS at_step
    FROM icon_files LEFT JOIN stored_files ON path = target
)
GROUP BY ALL
