-- The lines of both ledgers under common names.
SELECT 'mobile' AS ledger, account_id, bill_date, total_paid AS gain, balance_due AS loss, loaded_at FROM mobile_ledger
UNION ALL
SELECT 'fixed', account_id, bill_date, amount_billed, amount_unsettled, loaded_at FROM fixed_ledger
