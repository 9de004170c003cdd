-- Expected gains and losses by order month and channel, with subtotals.
SELECT horizon,
       CASE grouping(order_month, channel) WHEN 0 THEN 'month_channel' WHEN 1 THEN 'month' ELSE 'total' END AS level,
       order_month, channel,
       count(*) AS forecasts,
       count(*) FILTER (class = 1) AS predicted_losses,
       sum(IF(amount > 0, amount, 0)) AS expected_gain,
       sum(IF(amount < 0, -amount, 0)) AS expected_loss
FROM published_scores JOIN keyed_forecast_orders USING (order_key)
WHERE amount IS NOT NULL
GROUP BY horizon, ROLLUP (order_month, channel)
