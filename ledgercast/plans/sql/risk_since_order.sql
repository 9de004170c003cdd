-- Risk over the bills dated on or after each resolved order's day.
WITH dated AS (
    SELECT resolved.*, CAST(recorded_at AS DATE) AS ordered_on
    FROM resolve_order_accounts resolved JOIN scoring_orders USING (order_id)
    WHERE recorded_at >= DATE '2021-06-01' AND recorded_at < DATE '2023-01-01'),
later AS (
    SELECT order_id, gains, losses, rank() OVER (PARTITION BY order_id ORDER BY bill_date) AS place
    FROM dated JOIN labelling_bills USING (account_id)
    WHERE bill_date >= ordered_on)
SELECT wanted.order_id, horizon, account_id, CAST(count(place) AS INTEGER) AS bills,
       CAST(sum(gains) - sum(losses) AS DOUBLE) AS risk
FROM (SELECT *, CAST(unnest(range(1, 12)) AS INTEGER) AS horizon FROM dated) wanted
LEFT JOIN (SELECT * FROM later WHERE place <= 11) used ON used.order_id = wanted.order_id AND place <= horizon
GROUP BY ALL
