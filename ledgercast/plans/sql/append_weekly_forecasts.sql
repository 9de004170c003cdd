-- What each week's load found, from the first Monday of 2023 on.
SELECT *, (SELECT count(*) FROM inserted_uploads WHERE uploaded_at < week_start + 7) AS stored_keys
FROM (
    SELECT CAST(date_trunc('week', upload.uploaded_at) AS DATE) AS week_start,
           count(*) AS uploads,
           count(*) FILTER (status = 'inserted') AS inserted,
           count(*) FILTER (status = 'repeat') AS repeats,
           count(*) FILTER (status = 'conflict') AS conflicts,
           count(*) FILTER (status = 'invalid') AS invalid,
           count(*) FILTER (upload.valid AND holder.uploaded_at < date_trunc('week', upload.uploaded_at))
               AS matched_history
    FROM keyed_uploads upload
    JOIN publish_forecasts USING (upload_id)
    LEFT JOIN inserted_uploads holder
      ON holder.order_key = upload.order_key AND holder.account_key IS NOT DISTINCT FROM upload.account_key
    WHERE upload.uploaded_at >= DATE '2023-01-02'
    GROUP BY 1
)
