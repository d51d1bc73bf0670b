SELECT database_id, count(*) AS exposed_count, string_agg(path, ',' ORDER BY path) AS exposed_columns
FROM (SELECT *, concat(table_name, '.', column_name) AS path FROM catalog_columns)
WHERE table_schema = 'ai_curated' AND path IN ('customers.name', 'customers.email', 'orders.notes')
GROUP BY database_id
