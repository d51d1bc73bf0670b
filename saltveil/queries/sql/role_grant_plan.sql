WITH scoped AS (
    SELECT database_id, if(table_schema = 'shop', 'analyst_ro', 'ai_agent') AS role_name, table_schema, table_name
    FROM catalog_columns WHERE table_schema IN ('shop', 'ai_curated')
), wanted AS (
    SELECT *, 'SELECT' AS privilege_type FROM scoped
    UNION SELECT database_id, role_name, table_schema, NULL, 'USAGE' FROM scoped
), present AS (
    SELECT database_id, grantee, table_schema, table_name, privilege_type
    FROM role_grants SEMI JOIN catalog_columns USING (database_id)
    WHERE grantee IN ('analyst_ro', 'ai_agent')
)
SELECT *, 'grant' AS action FROM (FROM wanted EXCEPT FROM present)
UNION ALL
SELECT *, 'revoke' FROM (FROM present EXCEPT FROM wanted)
