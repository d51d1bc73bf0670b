SELECT database_id, table_name, column_name, data_type
FROM catalog_columns c
WHERE table_schema = 'ai_curated' AND NOT EXISTS (
    SELECT * FROM view_columns v
    WHERE v.database_id = c.database_id AND view_schema = 'ai_curated'
      AND view_name = table_name AND view_column = column_name
)
