-- The risk of each resolved account at each horizon.
SELECT * REPLACE (CAST(risk AS DOUBLE) AS risk) FROM exact_account_risk
