-- The kept orders' risk as a label, robustly scaled, and scaled from 0 to 1.
SELECT order_id, horizon, risk, is_loss, robust_risk,
       coalesce((risk - min(risk) OVER peers) / nullif(max(risk) OVER peers - min(risk) OVER peers, 0), 0) AS unit_risk
FROM robust_risks JOIN trim_outlier_orders USING (order_id)
WHERE kept
WINDOW peers AS (PARTITION BY horizon)
