-- The unscaled target and features of every order whose risk is known.
SELECT order_id, horizon, sign, 'target' AS col_name, log_magnitude AS value FROM labelled_orders WHERE sign IS NOT NULL
UNION ALL
SELECT order_id, horizon, sign, feature, mean_risk FROM labelled_order_encodings WHERE sign IS NOT NULL AND selected
