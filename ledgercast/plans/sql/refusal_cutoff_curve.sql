-- What refusing every forecast up to each cut-off would have avoided and forgone.
WITH exact AS (
    SELECT horizon, predicted_amount + 0 AS cutoff, account.risk
    FROM forecast_outcomes JOIN exact_account_risk account USING (account_id, horizon))
SELECT DISTINCT horizon, cutoff,
       count(*) OVER refusing AS refused,
       count(*) FILTER (risk < 0) OVER refusing AS refused_losses,
       CAST(sum(IF(risk < 0, -risk, 0)) OVER refusing AS DECIMAL(28, 2)) AS loss_avoided,
       CAST(sum(IF(risk < 0, 0, risk)) OVER refusing AS DECIMAL(28, 2)) AS gain_forgone
FROM exact
WINDOW refusing AS (PARTITION BY horizon ORDER BY cutoff)
