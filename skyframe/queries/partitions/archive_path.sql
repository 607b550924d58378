SELECT request_id, kind,
       CASE WHEN kind = 'none' THEN dataset || '.pq'
            WHEN regexp_full_match(dataset, 'passiv_\d+min_\w+') THEN stem || split_part(dataset, '_', 2) || '.parquet'
            ELSE stem || dataset || '.pq' END AS path
FROM (
    SELECT *, (epoch_us(end_at) - epoch_us(start_at)) / 86400e6 AS days,
           CASE WHEN days IS NULL THEN 'none' WHEN days > 27 AND days < 33 THEN 'month'
                WHEN days > 364 AND days <= 366 THEN 'year' ELSE 'other' END AS kind,
           CASE kind WHEN 'month' THEN strftime(start_at, '%Y/%m/%Y%m_') WHEN 'year' THEN strftime(start_at, '%Y/%Y_')
                ELSE strftime(start_at, '%Y/%m/%d/%Y%m%dT%H%M%S_') || strftime(end_at, '%Y%m%dT%H%M%S_') END AS stem
    FROM build_requests
    WHERE dataset IS NOT NULL
)
