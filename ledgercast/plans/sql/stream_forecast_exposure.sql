-- Expected gains and losses by week of upload.
SELECT CAST(date_trunc('week', uploaded_at) AS DATE) AS week_start, horizon,
       count(*) AS forecasts,
       count(*) FILTER (class = 1) AS predicted_losses,
       sum(IF(amount > 0, amount, 0)) AS expected_gain,
       sum(IF(amount < 0, -amount, 0)) AS expected_loss
FROM published_scores
WHERE amount IS NOT NULL
GROUP BY ALL
