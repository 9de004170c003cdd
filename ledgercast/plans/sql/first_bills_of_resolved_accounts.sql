-- The earliest bills of resolved accounts, with the running balance.
SELECT ledger, account_id, bill_no, bill_date, gains, losses,
       CAST(sum(gains) OVER so_far - sum(losses) OVER so_far AS DECIMAL(28, 2)) AS running_risk
FROM ledger_bills SEMI JOIN resolved_accounts USING (account_id)
WHERE bill_no <= 11
WINDOW so_far AS (PARTITION BY ledger, account_id ORDER BY bill_no)
