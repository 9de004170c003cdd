-- Predicted over actual amounts for the real gains, the real losses, and overall.
WITH exact AS (
    SELECT horizon, predicted_amount AS predicted, account.risk AS actual
    FROM forecast_outcomes JOIN exact_account_risk account USING (account_id, horizon))
SELECT horizon,
       sum(predicted) FILTER (actual >= 0) / nullif(sum(actual) FILTER (actual >= 0), 0) AS positive_ratio,
       sum(predicted) FILTER (actual < 0) / sum(actual) FILTER (actual < 0) AS negative_ratio,
       2 - sum(predicted) / nullif(sum(actual), 0) AS total_ratio
FROM horizons LEFT JOIN exact USING (horizon)
GROUP BY horizon
