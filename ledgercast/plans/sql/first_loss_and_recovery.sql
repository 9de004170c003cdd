-- When each account first fell into loss, how deep it went, and when it recovered.
WITH losers AS (
    SELECT account_id, min(horizon) AS first_loss_horizon, min(risk) AS worst_risk
    FROM account_risk_by_horizon WHERE risk < 0 GROUP BY ALL)
SELECT account_id, first_loss_horizon, worst_risk,
       min(horizon) FILTER (horizon > first_loss_horizon AND risk >= 0) AS recovery_horizon,
       min(horizon) FILTER (risk = worst_risk) AS worst_horizon,
       max(risk) FILTER (horizon = 11) AS final_risk,
       max(bills) AS bills
FROM losers JOIN account_risk_by_horizon USING (account_id)
GROUP BY account_id, first_loss_horizon, worst_risk
