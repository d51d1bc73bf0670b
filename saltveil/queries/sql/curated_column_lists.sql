SELECT database_id, table_name, string_agg(column_name, ',' ORDER BY column_name) AS column_names
FROM catalog_columns WHERE table_schema = 'ai_curated' GROUP BY ALL
