-- Every order to be scored once per feature, with its category.
SELECT * FROM extract_forecast_window
UNPIVOT INCLUDE NULLS (category FOR feature IN (
    channel, offer, device_model, payment_method, age_band, postcode, email_domain,
    seller_code, promo_code, order_note))
