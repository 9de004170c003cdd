-- What loading made of each upload.
SELECT upload.upload_id, upload.order_id, upload.account_id,
       CASE WHEN NOT upload.valid THEN 'invalid'
            WHEN upload.upload_id = holder.upload_id THEN 'inserted'
            WHEN upload.classes || upload.amounts IS NOT DISTINCT FROM holder.classes || holder.amounts THEN 'repeat'
            ELSE 'conflict' END AS status
FROM keyed_uploads upload
LEFT JOIN inserted_uploads holder
  ON holder.order_key = upload.order_key AND holder.account_key IS NOT DISTINCT FROM upload.account_key
