-- Ids that are written in several ways.
WITH cells AS (
    SELECT 'order' AS kind, order_id AS spelling FROM scoring_orders
    UNION ALL SELECT 'order', order_id FROM ecom_orders
    UNION ALL SELECT 'order', order_id FROM fixed_access
    UNION ALL SELECT 'order', current_order_id FROM fixed_access
    UNION ALL SELECT 'order', order_id FROM mobile_accounts
    UNION ALL SELECT 'account', account_id FROM scoring_orders
    UNION ALL SELECT 'account', account_id FROM fixed_access
    UNION ALL SELECT 'account', account_id FROM mobile_accounts
    UNION ALL SELECT 'account', account_id FROM ledger_lines),
ways AS (SELECT kind, spelling, count(*) AS uses FROM cells WHERE spelling IS NOT NULL GROUP BY ALL)
SELECT kind,
       translate(rtrim(spelling, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS folded_key,
       count(*) AS spellings,
       CAST(sum(uses) AS BIGINT) AS occurrences,
       first(spelling ORDER BY uses DESC, spelling) AS usual_spelling
FROM ways
GROUP BY ALL
HAVING count(*) > 1
