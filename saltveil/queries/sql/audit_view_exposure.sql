WITH RECURSIVE reached (database_id, grantee) AS (
    SELECT database_id, 'ai_agent' FROM catalog_columns
    UNION
    SELECT r.database_id, granted_role
    FROM reached r JOIN role_members m ON m.database_id = r.database_id AND member_role = grantee AND inherit_option
), held AS (
    SELECT * FROM role_grants SEMI JOIN reached USING (database_id, grantee)
    UNION SELECT * FROM role_grants WHERE grantee = 'PUBLIC'
), links AS (
    SELECT database_id, [view_schema, view_name, view_column] AS reader,
           [source_schema, source_table, source_column] AS source
    FROM view_columns WHERE treatment = 'keep'
), paths (database_id, origin, node) AS (
    SELECT database_id, [table_schema, table_name, column_name], [table_schema, table_name, column_name]
    FROM catalog_columns JOIN held USING (database_id, table_schema, table_name)
    WHERE privilege_type = 'SELECT' AND table_type <> 'BASE TABLE'
    UNION
    SELECT p.database_id, origin, source FROM paths p JOIN links l ON l.database_id = p.database_id AND reader = node
)
SELECT p.database_id, origin[1] AS view_schema, origin[2] AS view_name, origin[3] AS view_column,
       table_schema AS base_schema, table_name AS base_table, column_name AS base_column, sensitivity
FROM paths p JOIN catalog_columns c ON c.database_id = p.database_id AND node = [table_schema, table_name, column_name]
WHERE table_type = 'BASE TABLE' AND sensitivity <> 'none'
