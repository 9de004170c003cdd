-- Whether an order's risk is known and within five interquartile ranges of the median at every horizon.
WITH extremes AS (
    SELECT order_id, IF(count(robust_risk) = 11, max(abs(robust_risk)), NULL) AS max_abs_scaled
    FROM robust_risks GROUP BY ALL)
SELECT *, coalesce(max_abs_scaled < 5, false) AS kept FROM extremes
