-- Orders that occur once and whose own account is resolved, with their labels.
WITH single AS (
    SELECT order_id, max(account_id) AS account_id, CAST(max(recorded_at) AS DATE) AS recorded_date
    FROM scoring_orders WHERE order_id IS NOT NULL
    GROUP BY ALL HAVING count(*) = 1)
SELECT order_id, horizon, account_id, recorded_date, risk,
       CAST(risk < 0 OR risk IS NULL AS INTEGER) AS is_loss,
       CASE WHEN risk >= 0 THEN 'POS' WHEN risk < 0 THEN 'NEG' END AS sign,
       ln(1 + abs(risk)) AS log_magnitude
FROM single JOIN account_risk_by_horizon USING (account_id)
