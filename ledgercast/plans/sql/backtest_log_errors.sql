-- Errors in the regressors' scaled log units, per horizon and actual sign.
WITH units AS (
    SELECT horizon, sign,
           (ln(1 + abs(risk)) - center) / scale AS actual,
           (ln(1 + abs(predicted_amount)) - center) / scale AS predicted
    FROM forecast_outcomes JOIN fit_robust_scalers USING (horizon)
    WHERE col_name = 'target' AND sign = IF(risk >= 0, 'POS', 'NEG'))
SELECT horizon, sign,
       count(*) AS row_count,
       avg(abs(actual - predicted)) AS mae,
       median(abs(actual - predicted)) AS median_ae,
       avg((actual - predicted) ^ 2) AS mse,
       sqrt(mse) AS rmse,
       IF(min(actual) < max(actual), 1 - mse / var_pop(actual), NULL) AS r2
FROM units
GROUP BY horizon, sign
