WITH sizes AS (
    SELECT grain, count(*) AS size
    FROM (
        SELECT region, signup_date, unnest(['day', 'month', 'year']) AS grain
        FROM shop_customers JOIN salt_keys USING (customer_id)
    )
    GROUP BY grain, region, date_trunc(grain, signup_date)
)
SELECT grain, coalesce(sum(size), 0)::BIGINT AS customers, count(size) AS group_count,
       count(*) FILTER (size = 1) AS alone, coalesce(sum(size) FILTER (size < 5), 0)::BIGINT AS under_five,
       min(size) AS smallest_group
FROM (SELECT unnest(['day', 'month', 'year']) AS grain) LEFT JOIN sizes USING (grain)
GROUP BY grain
