-- How later lines changed the labels that were known at each quarter's end.
WITH days AS (
    SELECT horizon,
           CAST(unnest(['2021-09-30', '2021-12-31', '2022-03-31', '2022-06-30', '2022-09-30', '2022-12-31']) AS DATE)
               AS as_of
    FROM horizons),
compared AS (
    SELECT as_of, horizon, past.risk AS earlier, present.risk AS final
    FROM risk_at_quarter_ends past JOIN exact_account_risk present USING (account_id, horizon)
    WHERE past.risk IS NOT NULL)
SELECT as_of, horizon,
       count(earlier) AS known_accounts,
       count(*) FILTER (earlier < 0) AS loss_accounts,
       count(*) FILTER (earlier IS DISTINCT FROM final) AS restated,
       count(*) FILTER (earlier >= 0 AND final < 0) AS became_loss,
       count(*) FILTER (earlier < 0 AND final >= 0) AS left_loss
FROM days LEFT JOIN compared USING (as_of, horizon)
GROUP BY ALL
