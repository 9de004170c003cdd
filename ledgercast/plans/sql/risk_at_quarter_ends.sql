-- The risk of every billed account from the lines that were loaded by the end of each quarter.
WITH days AS (
    SELECT CAST(unnest(['2021-09-30', '2021-12-31', '2022-03-31', '2022-06-30', '2022-09-30', '2022-12-31']) AS DATE)
        AS as_of),
bills AS (
    SELECT as_of, account_id, ledger, bill_date, abs(sum(gain)) AS gains, abs(sum(loss)) AS losses
    FROM ledger_lines JOIN days ON CAST(loaded_at AS DATE) <= as_of
    GROUP BY ALL),
numbered AS (
    SELECT *,
           rank() OVER (PARTITION BY as_of, account_id, ledger ORDER BY bill_date NULLS FIRST) AS bill_no,
           bool_or(ledger = 'fixed') OVER (PARTITION BY as_of, account_id) AS has_fixed
    FROM bills)
SELECT as_of, account_id, horizon, sum(gains) - sum(losses) AS risk
FROM numbered JOIN horizons ON bill_no <= horizon
WHERE has_fixed = (ledger = 'fixed')
GROUP BY ALL
