-- Order rows by month and by what resolution made of them.
WITH marked AS (
    SELECT *, coalesce(recorded_at >= DATE '2021-06-01' AND recorded_at < DATE '2023-01-01', false) AS inside
    FROM scoring_orders),
counted AS (SELECT *, count(*) OVER (PARTITION BY inside, order_id) AS copies FROM marked)
SELECT CAST(date_trunc('month', recorded_at) AS DATE) AS order_month,
       CASE WHEN NOT inside THEN 'outside_window'
            WHEN order_id IS NULL THEN 'no_order_id'
            WHEN copies > 1 THEN 'repeated'
            WHEN order_id IN (SELECT order_id FROM fixed_account_candidates WHERE candidates > 1)
                THEN 'several_candidates'
            WHEN resolved.account_id IS NULL THEN 'no_account'
            WHEN counted.account_id IS NULL THEN 'own_missing'
            WHEN counted.account_id <> resolved.account_id THEN 'own_differs'
            ELSE 'own_agrees' END AS outcome,
       count(*) AS row_count
FROM counted LEFT JOIN resolve_order_accounts resolved USING (order_id)
GROUP BY 1, 2
