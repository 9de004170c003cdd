-- Encodings of the orders before July 2022, applied to the orders from then on.
WITH fitted AS (
    SELECT feature, category, horizon,
           count(*) AS row_count,
           IF(category IS NULL, NULL, CAST(sum(coalesce(risk, 0)) AS DOUBLE) / count(*)) AS mean_risk,
           IF(category IS NULL, NULL, count(*) FILTER (risk < 0 OR risk IS NULL) / count(*)) AS loss_rate
    FROM category_risks WHERE recorded_at < DATE '2022-07-01'
    GROUP BY feature, category, horizon),
encoded AS (
    SELECT order_id, horizon, feature, category IS NOT NULL AND row_count IS NULL AS unseen,
           coalesce(loss_rate, 0) AS loss_rate, coalesce(mean_risk, 0) AS mean_risk
    FROM (SELECT *, CAST(unnest(range(1, 12)) AS INTEGER) AS horizon FROM forecast_order_categories)
    LEFT JOIN fitted USING (feature, category, horizon)
    WHERE recorded_date >= DATE '2022-07-01')
SELECT order_id, horizon, kind,
       CAST(count(*) FILTER (unseen) AS INTEGER) AS unseen_features,
       max(value) FILTER (feature = 'channel') AS channel,
       max(value) FILTER (feature = 'offer') AS offer,
       max(value) FILTER (feature = 'device_model') AS device_model,
       max(value) FILTER (feature = 'payment_method') AS payment_method,
       max(value) FILTER (feature = 'age_band') AS age_band,
       max(value) FILTER (feature = 'postcode') AS postcode,
       max(value) FILTER (feature = 'email_domain') AS email_domain,
       max(value) FILTER (feature = 'seller_code') AS seller_code,
       max(value) FILTER (feature = 'promo_code') AS promo_code,
       max(value) FILTER (feature = 'order_note') AS order_note
FROM encoded UNPIVOT (value FOR kind IN (loss_rate, mean_risk))
GROUP BY ALL
