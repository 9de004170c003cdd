-- Errors in currency, per horizon and predicted branch.
WITH routed AS (
    SELECT horizon, IF(predicted_class = 0, 'POS', 'NEG') AS branch, risk AS actual, predicted_amount AS predicted
    FROM forecast_outcomes)
SELECT horizon, branch,
       count(*) AS row_count,
       avg(abs(actual - predicted)) AS mae,
       median(abs(actual - predicted)) AS median_ae,
       avg((actual - predicted) ^ 2) AS mse,
       sqrt(mse) AS rmse,
       IF(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
FROM routed
GROUP BY horizon, branch
