-- The encodings of all rows, beside those of the rows loaded before 2023.
WITH past_risk AS (
    SELECT * FROM risk_at_quarter_ends SEMI JOIN order_accounts_at_first_load USING (account_id)
    WHERE as_of = DATE '2022-12-31'),
earlier AS (
    SELECT feature, category, horizon,
           count(*) AS old_row_count,
           IF(category IS NULL, NULL, CAST(sum(coalesce(past.risk, 0)) AS DOUBLE) / count(*)) AS old_mean_risk,
           IF(category IS NULL, NULL, count(*) FILTER (past.risk < 0 OR past.risk IS NULL) / count(*)) AS old_loss_rate
    FROM category_risks LEFT JOIN past_risk past USING (account_id, horizon)
    WHERE loaded_at < DATE '2023-01-01'
    GROUP BY feature, category, horizon)
SELECT present.*, coalesce(old_row_count, 0) AS old_row_count, old_mean_risk, old_loss_rate
FROM fit_category_encodings present
LEFT JOIN earlier
  ON earlier.feature = present.feature AND earlier.horizon = present.horizon
 AND earlier.category IS NOT DISTINCT FROM present.category
