-- The first valid upload of each key.
SELECT * FROM keyed_uploads WHERE valid
QUALIFY row_number() OVER (PARTITION BY order_key, account_key ORDER BY uploaded_at, upload_id) = 1
