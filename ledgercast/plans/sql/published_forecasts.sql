-- The inserted uploads as the two result tables hold them.
SELECT order_id, account_id,
       classes[1] AS mtt_rk_01_c, classes[2] AS mtt_rk_02_c, classes[3] AS mtt_rk_03_c, classes[4] AS mtt_rk_04_c,
       classes[5] AS mtt_rk_05_c, classes[6] AS mtt_rk_06_c, classes[7] AS mtt_rk_07_c, classes[8] AS mtt_rk_08_c,
       classes[9] AS mtt_rk_09_c, classes[10] AS mtt_rk_10_c, classes[11] AS mtt_rk_11_c,
       amounts[1] AS mtt_rk_01_r, amounts[2] AS mtt_rk_02_r, amounts[3] AS mtt_rk_03_r, amounts[4] AS mtt_rk_04_r,
       amounts[5] AS mtt_rk_05_r, amounts[6] AS mtt_rk_06_r, amounts[7] AS mtt_rk_07_r, amounts[8] AS mtt_rk_08_r,
       amounts[9] AS mtt_rk_09_r, amounts[10] AS mtt_rk_10_r, amounts[11] AS mtt_rk_11_r
FROM inserted_uploads
