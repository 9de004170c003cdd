-- However the lines arrive, the stream ends with the batch result.
SELECT * FROM account_risk_by_horizon
