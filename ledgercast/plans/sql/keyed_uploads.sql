-- Uploads with their folded keys, and their finite scores by horizon.
SELECT upload_id, uploaded_at, order_id, account_id,
       translate(rtrim(order_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS order_key,
       translate(rtrim(account_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS account_key,
       coalesce(length(order_id) <= 255 AND coalesce(length(account_id), 0) <= 50, false) AS valid,
       [IF(isfinite(score), score, NULL) FOR score IN
           [mtt_rk_01_c, mtt_rk_02_c, mtt_rk_03_c, mtt_rk_04_c, mtt_rk_05_c, mtt_rk_06_c,
            mtt_rk_07_c, mtt_rk_08_c, mtt_rk_09_c, mtt_rk_10_c, mtt_rk_11_c]] AS classes,
       [IF(isfinite(score), score, NULL) FOR score IN
           [mtt_rk_01_r, mtt_rk_02_r, mtt_rk_03_r, mtt_rk_04_r, mtt_rk_05_r, mtt_rk_06_r,
            mtt_rk_07_r, mtt_rk_08_r, mtt_rk_09_r, mtt_rk_10_r, mtt_rk_11_r]] AS amounts
FROM forecast_uploads
