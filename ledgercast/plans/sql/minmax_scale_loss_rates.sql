-- The loss rates of the orders to be scored, rescaled to the range 0 to 1.
WITH ranges AS (
    SELECT horizon, feature, min(loss_rate) AS low, max(loss_rate) AS high FROM forecast_order_encodings GROUP BY ALL),
scaled AS (
    SELECT order_id, horizon, feature, (loss_rate - low) / IF(high > low, high - low, 1) AS value
    FROM forecast_order_encodings JOIN ranges USING (horizon, feature))
SELECT order_id, horizon,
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
FROM scaled
GROUP BY ALL
