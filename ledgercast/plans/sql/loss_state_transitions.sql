-- Moves between profit and loss from one real bill to the next.
WITH states AS (
    SELECT *, CASE WHEN risk >= 0 THEN 'POS' WHEN risk < 0 THEN 'NEG' ELSE 'UNKNOWN' END AS state
    FROM exact_account_risk),
moves AS (
    SELECT earlier.ledger, earlier.horizon, earlier.state AS from_state, later.state AS to_state, count(*) AS accounts
    FROM states earlier
    JOIN states later ON later.account_id = earlier.account_id AND later.horizon = earlier.horizon + 1
    WHERE later.bills = later.horizon
    GROUP BY ALL)
SELECT *, accounts / sum(accounts) OVER (PARTITION BY ledger, horizon, from_state) AS share FROM moves
