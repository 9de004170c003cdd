-- The regressors' target and features, robustly scaled.
WITH scaled AS (
    SELECT order_id, horizon, sign, col_name AS feature, (value - center) / scale AS value
    FROM regressor_values JOIN fit_robust_scalers USING (horizon, sign, col_name))
SELECT order_id, horizon, sign,
       max(value) FILTER (feature = 'target') AS target,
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
