-- Both encodings of every feature of the labelled orders.
SELECT order_id, horizon, is_loss, sign, feature, selected,
       IF(selected, coalesce(loss_rate, 0), NULL) AS loss_rate,
       IF(selected, coalesce(mean_risk, 0), NULL) AS mean_risk
FROM labelled_orders
JOIN order_categories USING (order_id)
JOIN encoding_catalog USING (feature)
LEFT JOIN fit_category_encodings USING (feature, category, horizon)
