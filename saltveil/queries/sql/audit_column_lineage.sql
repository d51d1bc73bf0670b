WITH RECURSIVE links AS (
    SELECT DISTINCT database_id, [view_schema, view_name, view_column] AS reader,
           [source_schema, source_table, source_column] AS source, treatment = 'keep' AS kept
    FROM view_columns
), paths (database_id, origin, node, kept, trail) AS (
    SELECT database_id, reader, source, kept, [source] FROM links WHERE reader[1] = 'ai_curated'
    UNION
    SELECT p.database_id, origin, source, p.kept AND l.kept, list_append(trail, source)
    FROM paths p JOIN links l ON l.database_id = p.database_id AND reader = node
    WHERE NOT list_contains(trail, source)
)
SELECT p.database_id, origin[2] AS view_name, origin[3] AS view_column,
       table_schema AS base_schema, table_name AS base_table, column_name AS base_column,
       min(len(trail))::INTEGER AS hops, bool_or(kept) AS in_clear, sensitivity,
       bool_or(kept AND coalesce(sensitivity, 'none') <> 'none') AS leaks
FROM paths p JOIN catalog_columns c ON c.database_id = p.database_id AND node = [table_schema, table_name, column_name]
WHERE table_type = 'BASE TABLE'
GROUP BY ALL
