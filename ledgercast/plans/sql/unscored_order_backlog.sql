-- The orders to be scored that have no published forecast under their own account.
SELECT order_id, account_id, recorded_date,
       IF(order_key IN (SELECT order_key FROM inserted_uploads), 'other_account', 'never_scored') AS reason
FROM keyed_forecast_orders due
WHERE NOT EXISTS (
    SELECT 1 FROM inserted_uploads held
    WHERE held.order_key = due.order_key AND held.account_key IS NOT DISTINCT FROM due.account_key)
