-- Accounts grouped through shared clients: the smallest id spreads along the links until nothing changes.
WITH RECURSIVE uses AS (SELECT DISTINCT client_id, account_id FROM scoring_orders WHERE account_id IS NOT NULL),
named(account_id, group_id) USING KEY (account_id) AS (
    SELECT DISTINCT account_id, account_id FROM uses
    UNION
    SELECT uses.account_id, min(offers.group_id)
    FROM (SELECT client_id, min(group_id) AS group_id FROM named JOIN uses USING (account_id) GROUP BY ALL) offers
    JOIN uses USING (client_id)
    JOIN recurring.named held ON held.account_id = uses.account_id
    WHERE offers.group_id < held.group_id
    GROUP BY uses.account_id)
SELECT account_id, group_id,
       count(*) OVER members AS group_accounts,
       count(*) FILTER (risk < 0) OVER members AS group_loss_accounts,
       CAST(sum(risk) OVER members AS DOUBLE) AS group_risk
FROM named LEFT JOIN (SELECT account_id, risk FROM exact_account_risk WHERE horizon = 11) USING (account_id)
WINDOW members AS (PARTITION BY group_id)
