-- Each label minus its horizon's median, divided by the interquartile range. Whole cents keep that exact.
WITH in_cents AS (SELECT *, round(risk * 100) AS cents FROM labelled_orders),
quartiles AS (SELECT horizon, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q FROM in_cents GROUP BY ALL)
SELECT order_id, horizon, risk, is_loss, (cents - q[2]) / IF(q[3] = q[1], 100, q[3] - q[1]) AS robust_risk
FROM in_cents JOIN quartiles USING (horizon)
