WITH RECURSIVE reached (database_id, grantee) AS (
    SELECT database_id, 'ai_agent' FROM catalog_columns
    UNION
    SELECT r.database_id, granted_role
    FROM reached r JOIN role_members m ON m.database_id = r.database_id AND member_role = grantee AND inherit_option
), held AS (
    SELECT * FROM role_grants SEMI JOIN reached USING (database_id, grantee)
    UNION SELECT * FROM role_grants WHERE grantee = 'PUBLIC'
), usable AS (
    SELECT DISTINCT database_id, table_schema, true AS granted
    FROM held WHERE privilege_type = 'USAGE' AND table_name IS NULL
)
SELECT database_id, table_schema, table_name, if(table_schema = 'ai_private', 'private', 'raw') AS zone,
       string_agg(DISTINCT grantee, ',' ORDER BY grantee) AS grantees, granted IS NOT NULL AS schema_usage
FROM held
JOIN catalog_columns USING (database_id, table_schema, table_name)
LEFT JOIN usable USING (database_id, table_schema)
WHERE privilege_type = 'SELECT' AND table_type = 'BASE TABLE' AND table_schema <> 'ai_curated'
GROUP BY ALL
