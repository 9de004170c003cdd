-- The mean risk and the loss rate of every category. A missing risk counts as 0 and as a loss.
SELECT feature, category, horizon,
       count(*) AS row_count,
       IF(category IS NULL, NULL, CAST(sum(coalesce(risk, 0)) AS DOUBLE) / count(*)) AS mean_risk,
       IF(category IS NULL, NULL, count(*) FILTER (risk < 0 OR risk IS NULL) / count(*)) AS loss_rate
FROM category_risks
GROUP BY feature, category, horizon
