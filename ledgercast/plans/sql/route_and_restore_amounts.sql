-- Two-stage scoring with the scorecard: the payment method gives the class, the offer the amount.
WITH routed AS (
    SELECT order_id, horizon, IF(payment_method > 0.5, 'NEG', 'POS') AS sign
    FROM encode_forecast_window WHERE kind = 'loss_rate'),
restored AS (
    SELECT order_id, horizon, sign, greatest(-5, least(5, offer)) * scale + center AS log_amount
    FROM routed
    JOIN scale_forecast_features USING (order_id, horizon, sign)
    JOIN fit_robust_scalers USING (horizon, sign)
    WHERE col_name = 'target')
SELECT order_id, horizon, CAST(sign = 'NEG' AS INTEGER) AS predicted_class, sign AS branch, log_amount,
       round_even((exp(log_amount) - 1) * IF(sign = 'NEG', -100, 100), 0) / 100 AS predicted_amount
FROM restored
