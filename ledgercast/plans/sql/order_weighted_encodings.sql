-- Encodings in which an account with k resolved orders weighs k and has k times its risk.
WITH weighted AS (
    SELECT feature, category, horizon, coalesce(resolved_orders, 1) AS k, resolved_orders * risk AS amount
    FROM category_risks LEFT JOIN resolved_accounts USING (account_id))
SELECT feature, category, horizon,
       CAST(sum(k) AS BIGINT) AS weight,
       IF(category IS NULL, NULL, CAST(sum(k * coalesce(amount, 0)) AS DOUBLE) / sum(k)) AS mean_risk,
       IF(category IS NULL, NULL, sum(IF(amount >= 0, 0, k)) / sum(k)) AS loss_rate
FROM weighted
GROUP BY feature, category, horizon
