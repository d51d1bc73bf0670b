SELECT database_id, table_schema, table_name, column_name, sensitivity IS NULL AS needs_review
FROM catalog_columns WHERE table_type = 'BASE TABLE' AND table_schema NOT IN ('ai_private', 'ai_curated')
