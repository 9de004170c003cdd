-- Missing, blank, distinct and longest values of every source column.
WITH cells AS (
    SELECT 'scoring_orders' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM scoring_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'ecom_orders' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM ecom_orders)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fixed_access' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fixed_access)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mobile_accounts' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM mobile_accounts)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'mobile_ledger' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM mobile_ledger)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fixed_ledger' AS table_name, * FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM fixed_ledger)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))),
typed AS (
    SELECT table_name, column_name, data_type = 'VARCHAR' AS is_text FROM information_schema.columns
    WHERE table_name IN (
        'scoring_orders', 'ecom_orders', 'fixed_access', 'mobile_accounts', 'mobile_ledger', 'fixed_ledger'))
SELECT table_name, column_name,
       count(cells.column_name) AS row_count,
       count(cells.column_name) - count(value) AS null_count,
       count(DISTINCT value) AS distinct_count,
       IF(is_text, count(*) FILTER (rtrim(value, ' ') = ''), NULL) AS blank_count,
       IF(is_text, CAST(max(length(value)) AS INTEGER), NULL) AS max_length
FROM typed LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
