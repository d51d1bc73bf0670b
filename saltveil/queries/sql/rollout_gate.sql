WITH RECURSIVE reached (database_id, grantee) AS (
    SELECT database_id, 'ai_agent' FROM catalog_columns
    UNION
    SELECT r.database_id, granted_role
    FROM reached r JOIN role_members m ON m.database_id = r.database_id AND member_role = grantee AND inherit_option
), held AS (
    SELECT * FROM role_grants SEMI JOIN reached USING (database_id, grantee)
    UNION SELECT * FROM role_grants WHERE grantee = 'PUBLIC'
), findings (database_id, kind) AS (
    SELECT database_id, 'missing'
    FROM (
        SELECT database_id, source_schema, source_table, source_column FROM view_columns
        EXCEPT SELECT database_id, table_schema, table_name, column_name FROM catalog_columns
    )
    UNION ALL
    SELECT database_id, 'forbidden' FROM catalog_columns
    WHERE table_schema = 'ai_curated'
      AND concat(table_name, '.', column_name) IN ('customers.name', 'customers.email', 'orders.notes')
    UNION ALL
    SELECT database_id, if(table_schema = 'ai_private', 'private', 'raw')
    FROM (
        SELECT database_id, table_schema, table_name FROM held WHERE privilege_type = 'SELECT'
        INTERSECT SELECT database_id, table_schema, table_name FROM catalog_columns WHERE table_type = 'BASE TABLE'
    )
    WHERE table_schema <> 'ai_curated'
)
SELECT database_id,
       count(*) FILTER (kind = 'missing') AS missing_columns,
       count(*) FILTER (kind = 'forbidden') AS forbidden_columns,
       count(*) FILTER (kind = 'raw') AS raw_tables,
       count(*) FILTER (kind = 'private') AS private_tables,
       count(kind) = 0 AS passed
FROM (SELECT DISTINCT database_id FROM catalog_columns) LEFT JOIN findings USING (database_id)
GROUP BY database_id
