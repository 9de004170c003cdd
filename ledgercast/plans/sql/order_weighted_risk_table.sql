-- The label table with every risk multiplied by the account's number of resolved orders.
SELECT order_id, account_id, resolved_orders, COLUMNS('^mtt_rk_') * resolved_orders
FROM build_order_risk_table JOIN resolved_accounts USING (account_id)
