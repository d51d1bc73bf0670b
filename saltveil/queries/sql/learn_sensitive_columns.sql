SELECT database_id, table_schema, table_name, column_name, sensitivity
FROM catalog_columns WHERE table_type = 'BASE TABLE' AND (sensitivity IS NULL OR database_id % 5 = 0)
