-- Usable published scores beside the real risk, for accounts whose risk is known at every horizon.
SELECT upload_id, horizon, order_id, account_id,
       CAST(class AS INTEGER) AS predicted_class, amount AS predicted_amount, risk, CAST(risk < 0 AS INTEGER) AS is_loss
FROM published_scores JOIN account_risk_by_horizon USING (account_id, horizon)
WHERE class IN (0, 1) AND amount IS NOT NULL
  AND account_id NOT IN (SELECT account_id FROM account_risk_by_horizon WHERE risk IS NULL)
