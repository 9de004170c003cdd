-- The orders of the forecast window whose ids fit the result tables and occur once.
WITH counted AS (
    SELECT *, count(*) OVER (
        PARTITION BY translate(rtrim(order_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
    ) AS copies
    FROM scoring_orders
    WHERE recorded_at >= DATE '2021-09-01' AND recorded_at < DATE '2023-01-01')
SELECT order_id, account_id, CAST(recorded_at AS DATE) AS recorded_date,
       channel, offer, device_model, payment_method, age_band, postcode, email_domain,
       seller_code, promo_code, order_note
FROM counted
WHERE copies = 1 AND length(order_id) <= 255 AND coalesce(length(account_id), 0) <= 50
