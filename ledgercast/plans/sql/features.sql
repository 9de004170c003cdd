-- The text features of the orders, in model order.
SELECT feature, CAST(feature_no AS INTEGER) AS feature_no
FROM unnest(['channel', 'offer', 'device_model', 'payment_method', 'age_band', 'postcode',
             'email_domain', 'seller_code', 'promo_code', 'order_note']) WITH ORDINALITY AS listed(feature, feature_no)
