-- Each account's bills in the ledger that labels it: the fixed one if it has any there.
SELECT * FROM ledger_bills
WHERE ledger = 'fixed' OR account_id NOT IN (SELECT account_id FROM ledger_bills WHERE ledger = 'fixed')
