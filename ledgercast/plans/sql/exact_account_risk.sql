-- The risk of each resolved account at each horizon, as a decimal.
SELECT account.account_id, horizon, max(ledger) AS ledger, CAST(count(bill_no) AS INTEGER) AS bills,
       sum(gains) - sum(losses) AS risk
FROM (SELECT account_id, CAST(unnest(range(1, 12)) AS INTEGER) AS horizon FROM resolved_accounts) account
LEFT JOIN labelling_bills bill ON bill.account_id = account.account_id AND bill_no <= horizon
GROUP BY ALL
