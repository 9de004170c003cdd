-- The orders of the label window that end with exactly one account.
SELECT order_id, account_id FROM apply_mobile_overrides WHERE account_id IS NOT NULL
