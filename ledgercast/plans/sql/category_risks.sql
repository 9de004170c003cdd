-- Every order row once per feature and horizon, with the risk of its own account.
SELECT feature, category, horizon, order_id, account_id, recorded_at, loaded_at, risk, bills IS NOT NULL AS resolved
FROM (SELECT *, CAST(unnest(range(1, 12)) AS INTEGER) AS horizon FROM order_categories)
LEFT JOIN exact_account_risk USING (account_id, horizon)
