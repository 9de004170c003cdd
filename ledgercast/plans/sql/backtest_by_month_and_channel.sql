-- Class and amount quality per order month, channel and horizon.
SELECT order_month, channel, horizon,
       count(*) AS row_count,
       count(*) FILTER (is_loss = 1) AS actual_losses,
       count(*) FILTER (predicted_class = 1) AS predicted_losses,
       count(*) FILTER (is_loss = 1 AND predicted_class = 1) AS caught_losses,
       IF(caught_losses = 0, 0, 2 * caught_losses / (actual_losses + predicted_losses)) AS f1_score,
       avg(abs(risk - predicted_amount)) AS mae
FROM forecast_outcomes JOIN inserted_uploads USING (upload_id) JOIN keyed_forecast_orders USING (order_key)
GROUP BY order_month, channel, horizon
