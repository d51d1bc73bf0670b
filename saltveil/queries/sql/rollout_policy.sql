WITH contacts AS (
    SELECT value FROM (SELECT unnest([name, email, phone]) AS value FROM shop_customers) WHERE value <> ''
), staged AS (
    SELECT count(*) AS staged_rows,
           count(*) FILTER (channel IN (SELECT value FROM contacts)) AS in_channel,
           count(*) FILTER (order_ref IN (SELECT value FROM contacts)) AS in_ref
    FROM support_tickets JOIN salt_keys USING (customer_id)
), dry_runs (policy, staged_rows, leaked_cells) AS (
    SELECT 'base', staged_rows, in_channel FROM staged
    UNION ALL SELECT 'with_ref', staged_rows, in_channel + in_ref FROM staged
)
SELECT policy, NULL::VARCHAR AS missing_columns, staged_rows, leaked_cells,
       if(leaked_cells > 0, 'leak', 'published') AS outcome, if(leaked_cells > 0, 0, staged_rows) AS published_rows
FROM dry_runs
UNION ALL SELECT 'stale', 'mobile', NULL, NULL, 'drift', 0
