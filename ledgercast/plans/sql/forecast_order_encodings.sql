-- Both encodings of every feature of the orders to be scored.
SELECT order_id, horizon, feature,
       IF(selected, coalesce(loss_rate, 0), NULL) AS loss_rate,
       IF(selected, coalesce(mean_risk, 0), NULL) AS mean_risk
FROM (SELECT *, CAST(unnest(range(1, 12)) AS INTEGER) AS horizon FROM forecast_order_categories)
JOIN encoding_catalog USING (feature)
LEFT JOIN fit_category_encodings USING (feature, category, horizon)
