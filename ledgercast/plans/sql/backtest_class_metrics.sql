-- Confusion counts, precision, recall and F1 of the loss class.
WITH counts AS (
    SELECT horizon,
           count(*) FILTER (is_loss = 1) AS positives,
           count(*) FILTER (is_loss = 0) AS negatives,
           count(*) FILTER (is_loss = 1 AND predicted_class = 1) AS tp,
           count(*) FILTER (is_loss = 0 AND predicted_class = 0) AS tn,
           count(*) FILTER (is_loss = 0 AND predicted_class = 1) AS fp,
           count(*) FILTER (is_loss = 1 AND predicted_class = 0) AS fn
    FROM horizons LEFT JOIN forecast_outcomes USING (horizon)
    GROUP BY ALL)
SELECT *,
       IF(tp = 0, 0, tp / (tp + fp)) AS loss_precision,
       IF(tp = 0, 0, tp / (tp + fn)) AS loss_recall,
       IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
FROM counts
