-- Each ledger's own risk, for resolved accounts that are billed in both.
WITH risks AS (
    SELECT account_id, horizon, ledger, CAST(sum(gains) - sum(losses) AS DOUBLE) AS risk
    FROM first_bills_of_resolved_accounts JOIN horizons ON bill_no <= horizon
    GROUP BY ALL)
SELECT account_id, horizon, mobile.risk AS mobile_risk, fixed.risk AS fixed_risk,
       coalesce(mobile.risk < 0 AND fixed.risk >= 0, false) AS hides_loss
FROM risks mobile JOIN risks fixed USING (account_id, horizon)
WHERE mobile.ledger = 'mobile' AND fixed.ledger = 'fixed'
