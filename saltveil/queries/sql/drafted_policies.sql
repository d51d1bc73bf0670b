WITH RECURSIVE links AS (
    SELECT DISTINCT database_id, [view_schema, view_name, view_column] AS reader,
           [source_schema, source_table, source_column] AS source, treatment
    FROM view_columns
), paths (database_id, origin, node, treatment) AS (
    SELECT * FROM links WHERE reader[1] = 'ai_curated'
    UNION
    SELECT p.database_id, origin, source, if(p.treatment = 'keep', l.treatment, p.treatment)
    FROM paths p JOIN links l ON l.database_id = p.database_id AND reader = node
), sources AS (
    SELECT p.database_id, origin, [table_schema, table_name] AS base, column_name, sensitivity,
           bool_or(treatment = 'keep') AS in_clear
    FROM paths p
    JOIN catalog_columns c ON c.database_id = p.database_id AND node = [table_schema, table_name, column_name]
    WHERE table_type = 'BASE TABLE' AND (treatment = 'keep' OR table_schema <> 'ai_private')
    GROUP BY ALL
), tangled AS (
    SELECT database_id, origin FROM sources GROUP BY ALL HAVING count(*) > 1
    UNION
    SELECT database_id, origin
    FROM (SELECT database_id, origin, node AS reader FROM paths UNION SELECT database_id, origin, origin FROM paths)
    JOIN links USING (database_id, reader)
    WHERE treatment <> 'keep'
    GROUP BY ALL HAVING count(DISTINCT (reader, treatment)) > 1
), treated AS (
    SELECT database_id, origin[2] AS view_name, base, column_name, if(in_clear, 'keep', masks.treatment) AS treatment,
           in_clear AND (
               sensitivity <> 'none' OR base[1] = 'ai_private'
               OR concat(base[2], '.', column_name) IN ('customers.name', 'customers.email', 'orders.notes')
           ) AS leaks,
           in_clear AND sensitivity IS NULL AS unreviewed, is_tangled
    FROM (SELECT DISTINCT database_id, origin FROM paths)
    LEFT JOIN (SELECT *, true AS is_tangled FROM tangled) USING (database_id, origin)
    LEFT JOIN sources USING (database_id, origin)
    LEFT JOIN (SELECT * FROM paths WHERE treatment <> 'keep') masks USING (database_id, origin)
)
SELECT database_id, view_name, min(base)[1] AS base_schema, min(base)[2] AS base_table,
       coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (treatment = 'keep'), '') AS keep,
       coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (treatment = 'hash'), '') AS hash,
       coalesce(string_agg(DISTINCT column_name, ',' ORDER BY column_name) FILTER (treatment = 'length'), '') AS length,
       CASE
           WHEN bool_or(base IS NULL) THEN 'drift'
           WHEN bool_or(leaks) THEN 'leak'
           WHEN count(DISTINCT base) > 1 OR bool_or(is_tangled OR treatment NOT IN ('keep', 'hash', 'length'))
               THEN 'unsupported'
           WHEN bool_or(unreviewed) THEN 'needs_review'
           ELSE 'ready'
       END AS status
FROM treated GROUP BY database_id, view_name
