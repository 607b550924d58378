-- All readings, with their time and archive month; both are null where the date is not valid.
SELECT * REPLACE (CASE WHEN NOT isnan(energy_wh) THEN energy_wh END AS energy_wh),
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d') AND date >= '0001'
            THEN try_cast(date AS TIMESTAMP) END AS datetime_gmt,
       date_trunc('month', datetime_gmt - INTERVAL 12 HOUR)::DATE AS partition_month
FROM pv_readings
