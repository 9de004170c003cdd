-- The fixed-line accounts that each web-shop order may belong to.
WITH found AS (
    SELECT DISTINCT order_id, account_id, matched_by
    FROM (
        SELECT current_order_id AS order_id, account_id, 'current' AS matched_by FROM fixed_access
        UNION ALL
        SELECT order_id, account_id, 'plain' FROM fixed_access
        WHERE order_id NOT IN (
            SELECT current_order_id FROM fixed_access WHERE current_order_id IS NOT NULL
            GROUP BY ALL HAVING count(account_id) = count(*)))
    WHERE account_id IS NOT NULL
      AND order_id IN (SELECT order_id FROM ecom_orders WHERE recorded_at >= DATE '2021-06-01'))
SELECT order_id, account_id, min(matched_by) AS matched_by, count(*) OVER (PARTITION BY order_id) AS candidates
FROM found
GROUP BY order_id, account_id
