-- The encodings with one column per horizon and kind.
SELECT feature, feature_no, category,
       max(mean_risk) FILTER (horizon = 1) AS mtt_rk_01,
       max(mean_risk) FILTER (horizon = 2) AS mtt_rk_02,
       max(mean_risk) FILTER (horizon = 3) AS mtt_rk_03,
       max(mean_risk) FILTER (horizon = 4) AS mtt_rk_04,
       max(mean_risk) FILTER (horizon = 5) AS mtt_rk_05,
       max(mean_risk) FILTER (horizon = 6) AS mtt_rk_06,
       max(mean_risk) FILTER (horizon = 7) AS mtt_rk_07,
       max(mean_risk) FILTER (horizon = 8) AS mtt_rk_08,
       max(mean_risk) FILTER (horizon = 9) AS mtt_rk_09,
       max(mean_risk) FILTER (horizon = 10) AS mtt_rk_10,
       max(mean_risk) FILTER (horizon = 11) AS mtt_rk_11,
       max(loss_rate) FILTER (horizon = 1) AS mtt_rk_01_b,
       max(loss_rate) FILTER (horizon = 2) AS mtt_rk_02_b,
       max(loss_rate) FILTER (horizon = 3) AS mtt_rk_03_b,
       max(loss_rate) FILTER (horizon = 4) AS mtt_rk_04_b,
       max(loss_rate) FILTER (horizon = 5) AS mtt_rk_05_b,
       max(loss_rate) FILTER (horizon = 6) AS mtt_rk_06_b,
       max(loss_rate) FILTER (horizon = 7) AS mtt_rk_07_b,
       max(loss_rate) FILTER (horizon = 8) AS mtt_rk_08_b,
       max(loss_rate) FILTER (horizon = 9) AS mtt_rk_09_b,
       max(loss_rate) FILTER (horizon = 10) AS mtt_rk_10_b,
       max(loss_rate) FILTER (horizon = 11) AS mtt_rk_11_b
FROM fit_category_encodings JOIN features USING (feature)
GROUP BY ALL
