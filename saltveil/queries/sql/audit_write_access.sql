WITH RECURSIVE reached (database_id, role_name, grantee) AS (
    SELECT database_id, unnest(['analyst_ro', 'ai_agent']), unnest(['analyst_ro', 'ai_agent']) FROM catalog_columns
    UNION
    SELECT r.database_id, role_name, granted_role
    FROM reached r JOIN role_members m ON m.database_id = r.database_id AND member_role = grantee AND inherit_option
), holders AS (
    SELECT * FROM reached UNION SELECT database_id, role_name, 'PUBLIC' FROM reached
)
SELECT database_id, role_name, table_schema, table_name,
       string_agg(DISTINCT privilege_type, ',' ORDER BY privilege_type) AS privileges
FROM role_grants
JOIN holders USING (database_id, grantee)
JOIN catalog_columns USING (database_id, table_schema, table_name)
WHERE privilege_type IN ('INSERT', 'UPDATE', 'DELETE', 'TRUNCATE')
GROUP BY ALL
