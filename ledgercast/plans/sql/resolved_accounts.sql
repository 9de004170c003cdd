-- The accounts that orders were resolved to.
SELECT account_id, count(*) AS resolved_orders FROM resolve_order_accounts GROUP BY ALL
