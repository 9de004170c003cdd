-- Both feature matrices of the orders to be scored.
SELECT order_id, horizon, kind,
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
FROM forecast_order_encodings UNPIVOT INCLUDE NULLS (value FOR kind IN (loss_rate, mean_risk))
GROUP BY ALL
