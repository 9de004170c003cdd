-- The 100 accounts with the deepest loss at each horizon.
SELECT horizon, CAST(rank() OVER deepest_first AS INTEGER) AS position, account_id,
       CAST(risk AS DOUBLE) AS risk, resolved_orders,
       CAST(sum(risk) OVER deepest_first / sum(risk) OVER (PARTITION BY horizon) AS DOUBLE) AS cumulative_share
FROM exact_account_risk JOIN resolved_accounts USING (account_id)
WHERE risk < 0
WINDOW deepest_first AS (PARTITION BY horizon ORDER BY risk, account_id)
QUALIFY position <= 100
