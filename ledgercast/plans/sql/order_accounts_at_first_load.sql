-- Resolution over the rows that were loaded before 2023.
WITH order_rows AS (SELECT * FROM scoring_orders WHERE loaded_at < DATE '2023-01-01'),
shop AS (SELECT * FROM ecom_orders),
subscriptions AS (SELECT * FROM fixed_access WHERE loaded_at < DATE '2023-01-01'),
mobile_rows AS (SELECT * FROM mobile_accounts WHERE loaded_at < DATE '2023-01-01'),
found AS (
    SELECT DISTINCT order_id, account_id, matched_by
    FROM (
        SELECT current_order_id AS order_id, account_id, 'current' AS matched_by FROM subscriptions
        UNION ALL
        SELECT order_id, account_id, 'plain' FROM subscriptions
        WHERE order_id NOT IN (
            SELECT current_order_id FROM subscriptions WHERE current_order_id IS NOT NULL
            GROUP BY ALL HAVING count(account_id) = count(*)))
    WHERE account_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM shop WHERE recorded_at >= DATE '2021-06-01')),
placed AS (
    SELECT order_id FROM order_rows
    WHERE order_id IS NOT NULL AND recorded_at >= DATE '2021-06-01' AND recorded_at < DATE '2023-01-01'
    GROUP BY ALL HAVING count(*) = 1),
fixed AS (
    SELECT order_id, count(DISTINCT account_id) AS accounts, max(account_id) AS account_id FROM found GROUP BY ALL),
mobile AS (SELECT order_id, count(*) AS records, max(account_id) AS account_id FROM mobile_rows GROUP BY ALL),
decided AS (
    SELECT order_id, IF(records = 1, mobile.account_id, fixed.account_id) AS account_id
    FROM placed LEFT JOIN fixed USING (order_id) LEFT JOIN mobile USING (order_id)
    WHERE coalesce(accounts, 0) <= 1)
SELECT * FROM decided WHERE account_id IS NOT NULL
