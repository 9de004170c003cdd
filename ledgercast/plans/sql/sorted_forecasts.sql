-- The published forecasts, numbered in the order of their export. Where its files end is not defined.
SELECT row_number() OVER (ORDER BY order_id, account_id NULLS FIRST) AS position, * FROM published_forecasts
