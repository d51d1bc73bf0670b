SELECT database_id, table_schema, table_name, column_name
FROM catalog_columns
WHERE table_schema = 'ai_curated'
  AND concat(table_name, '.', column_name) IN ('customers.name', 'customers.email', 'orders.notes')
