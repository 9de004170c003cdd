-- The orders to be scored, with their folded keys and their month.
SELECT order_id, account_id, recorded_date, channel,
       CAST(date_trunc('month', recorded_date) AS DATE) AS order_month,
       translate(rtrim(order_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS order_key,
       translate(rtrim(account_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS account_key
FROM extract_forecast_window
