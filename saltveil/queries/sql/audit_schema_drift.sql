WITH live AS (
    SELECT database_id, table_schema AS source_schema, table_name AS source_table, column_name AS source_column
    FROM catalog_columns
), drifted AS (
    SELECT DISTINCT database_id, view_schema, view_name, source_schema, source_table, source_column
    FROM view_columns ANTI JOIN live USING (database_id, source_schema, source_table, source_column)
)
SELECT *, 'column_missing' AS reason FROM drifted SEMI JOIN live USING (database_id, source_schema, source_table)
UNION ALL
SELECT *, 'table_missing' FROM drifted ANTI JOIN live USING (database_id, source_schema, source_table)
