-- Each published forecast with the resolved account and the real risks of its order.
SELECT forecast.order_id, forecast.account_id, risk.account_id AS resolved_account_id,
       forecast.* EXCLUDE (order_id, account_id), risk.* EXCLUDE (order_id, account_id)
FROM published_forecasts forecast
LEFT JOIN build_order_risk_table risk ON risk.order_id = forecast.order_id
