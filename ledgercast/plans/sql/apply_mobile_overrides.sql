-- Each unambiguous order's account before and after the mobile records.
WITH placed AS (
    SELECT order_id FROM scoring_orders
    WHERE order_id IS NOT NULL AND recorded_at >= DATE '2021-06-01' AND recorded_at < DATE '2023-01-01'
    GROUP BY ALL HAVING count(*) = 1),
mobile AS (SELECT order_id, count(*) AS records, max(account_id) AS account_id FROM mobile_accounts GROUP BY ALL)
SELECT order_id,
       candidate.account_id AS fixed_account_id,
       IF(records = 1, mobile.account_id, candidate.account_id) AS account_id,
       CASE WHEN records IS NULL THEN 'unmatched'
            WHEN records > 1 THEN 'ambiguous'
            WHEN mobile.account_id IS NOT DISTINCT FROM candidate.account_id THEN 'same'
            WHEN candidate.account_id IS NULL THEN 'filled'
            WHEN mobile.account_id IS NULL THEN 'erased'
            ELSE 'replaced' END AS action
FROM placed
LEFT JOIN fixed_account_candidates candidate USING (order_id)
LEFT JOIN mobile USING (order_id)
WHERE coalesce(candidates, 0) <= 1
