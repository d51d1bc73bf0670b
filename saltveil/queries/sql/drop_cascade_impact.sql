WITH RECURSIVE links AS (
    SELECT DISTINCT database_id, [view_schema, view_name] AS reader, [source_schema, source_table] AS source
    FROM view_columns WHERE view_schema <> 'shop'
), paths (database_id, origin, node, trail) AS (
    SELECT database_id, reader, source, [source] FROM links
    UNION
    SELECT p.database_id, origin, source, list_append(trail, source)
    FROM paths p JOIN links l ON l.database_id = p.database_id AND reader = node
    WHERE NOT list_contains(trail, source)
)
SELECT database_id, origin[1] AS view_schema, origin[2] AS view_name,
       min(len(trail))::INTEGER AS hops, count(DISTINCT node) AS shop_tables
FROM paths WHERE node[1] = 'shop' GROUP BY ALL
