-- uses: products
SELECT product_id, attr_key, last(attr_value ORDER BY place) AS attr_value
FROM (
    SELECT product_id, attr.variable || '_' || attr.name AS attr_key, attr.value AS attr_value, place
    FROM (SELECT product_id, unnest(channel_attrs) AS attr, generate_subscripts(channel_attrs, 1) AS place
        FROM products)
    WHERE attr.variable IS NOT NULL AND attr.name NOT IN ('area', '_satpy_id')
    UNION ALL
    SELECT product_id, 'end_time', strftime(scan_time, '%Y-%m-%d %H:%M:%S'), 2147483647 FROM products
)
GROUP BY ALL
