-- Risks from the lines loaded before 2023, beside those from all lines.
SELECT account_id, horizon, CAST(past.risk AS DOUBLE) AS old_risk, CAST(present.risk AS DOUBLE) AS risk,
       past.risk IS DISTINCT FROM present.risk AS changed
FROM exact_account_risk present
LEFT JOIN (SELECT * FROM risk_at_quarter_ends WHERE as_of = DATE '2022-12-31') past USING (account_id, horizon)
