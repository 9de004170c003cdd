-- The kept orders with their loss label and their categories' loss rates.
SELECT order_id, horizon, is_loss,
       max(loss_rate) FILTER (feature = 'channel') AS channel,
       max(loss_rate) FILTER (feature = 'offer') AS offer,
       max(loss_rate) FILTER (feature = 'device_model') AS device_model,
       max(loss_rate) FILTER (feature = 'payment_method') AS payment_method,
       max(loss_rate) FILTER (feature = 'age_band') AS age_band,
       max(loss_rate) FILTER (feature = 'postcode') AS postcode,
       max(loss_rate) FILTER (feature = 'email_domain') AS email_domain,
       max(loss_rate) FILTER (feature = 'seller_code') AS seller_code,
       max(loss_rate) FILTER (feature = 'promo_code') AS promo_code,
       max(loss_rate) FILTER (feature = 'order_note') AS order_note
FROM labelled_order_encodings JOIN trim_outlier_orders USING (order_id)
WHERE kept
GROUP BY ALL
