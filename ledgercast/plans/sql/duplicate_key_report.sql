-- Keys that occur more than once, and how many different rows they have apart from the load time.
WITH keyed AS (
    SELECT 'scoring_orders' AS table_name, order_id, to_json(content) AS content
    FROM (SELECT * EXCLUDE (loaded_at) FROM scoring_orders) content
    UNION ALL BY NAME
    SELECT 'ecom_orders' AS table_name, order_id, to_json(content) AS content FROM ecom_orders content
    UNION ALL BY NAME
    SELECT 'fixed_access' AS table_name, current_order_id AS order_id, to_json(content) AS content
    FROM (SELECT * EXCLUDE (loaded_at) FROM fixed_access) content
    UNION ALL BY NAME
    SELECT 'mobile_accounts' AS table_name, order_id, to_json(content) AS content
    FROM (SELECT * EXCLUDE (loaded_at) FROM mobile_accounts) content
    UNION ALL BY NAME
    SELECT 'mobile_ledger' AS table_name, bill_ref_no, line_no, to_json(content) AS content
    FROM (SELECT * EXCLUDE (loaded_at) FROM mobile_ledger) content
    UNION ALL BY NAME
    SELECT 'fixed_ledger' AS table_name, bill_ref_no, line_no, to_json(content) AS content
    FROM (SELECT * EXCLUDE (loaded_at) FROM fixed_ledger) content)
SELECT table_name, order_id, bill_ref_no, line_no, count(*) AS row_count, count(DISTINCT content) AS versions
FROM keyed
WHERE order_id IS NOT NULL OR (bill_ref_no IS NOT NULL AND line_no IS NOT NULL)
GROUP BY ALL
HAVING count(*) > 1
