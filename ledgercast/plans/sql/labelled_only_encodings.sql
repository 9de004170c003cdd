-- Encodings of the rows whose own account is resolved, beside the loss rate of all rows.
WITH labelled AS (
    SELECT feature, category, horizon,
           count(*) AS row_count,
           IF(category IS NULL, NULL, CAST(sum(coalesce(risk, 0)) AS DOUBLE) / count(*)) AS mean_risk,
           IF(category IS NULL, NULL, count(*) FILTER (risk < 0 OR risk IS NULL) / count(*)) AS loss_rate
    FROM category_risks WHERE resolved
    GROUP BY feature, category, horizon)
SELECT labelled.*, overall.loss_rate AS all_rows_loss_rate
FROM labelled JOIN fit_category_encodings overall USING (feature, category, horizon)
