-- The 22 back-test metrics, rounded to six decimals and then to two, halves going to the even digit.
WITH listed AS (
    SELECT horizon,
           unnest(range(1, 23)) AS position,
           unnest(['Positives', 'Negatives', 'TP', 'TN', 'FP', 'FN', 'f1_score', 'precision', 'recall',
                   'POS mean_absolute_error', 'POS median_absolute_error', 'POS mean_squared_error',
                   'POS root_mean_squared_error', 'POS r2_score',
                   'NEG mean_absolute_error', 'NEG median_absolute_error', 'NEG mean_squared_error',
                   'NEG root_mean_squared_error', 'NEG r2_score',
                   '% of negative amount', '% of positive amount', '% of total amount']) AS metric,
           unnest([positives, negatives, tp, tn, fp, fn, f1_score, loss_precision, loss_recall,
                   pos.mae, pos.median_ae, pos.mse, pos.rmse, pos.r2,
                   neg.mae, neg.median_ae, neg.mse, neg.rmse, neg.r2,
                   negative_ratio, positive_ratio, total_ratio]) AS unrounded
    FROM backtest_class_metrics
    JOIN backtest_amount_ratios USING (horizon)
    LEFT JOIN (SELECT * FROM backtest_branch_errors WHERE branch = 'POS') pos USING (horizon)
    LEFT JOIN (SELECT * FROM backtest_branch_errors WHERE branch = 'NEG') neg USING (horizon)),
rounded AS (SELECT *, round_even(round_even(unrounded * 1e6, 0) / 1e4, 0) / 100 AS value FROM listed)
SELECT metric, CAST(position AS INTEGER) AS position,
       max(value) FILTER (horizon = 1) AS mtt_rk_01,
       max(value) FILTER (horizon = 2) AS mtt_rk_02,
       max(value) FILTER (horizon = 3) AS mtt_rk_03,
       max(value) FILTER (horizon = 4) AS mtt_rk_04,
       max(value) FILTER (horizon = 5) AS mtt_rk_05,
       max(value) FILTER (horizon = 6) AS mtt_rk_06,
       max(value) FILTER (horizon = 7) AS mtt_rk_07,
       max(value) FILTER (horizon = 8) AS mtt_rk_08,
       max(value) FILTER (horizon = 9) AS mtt_rk_09,
       max(value) FILTER (horizon = 10) AS mtt_rk_10,
       max(value) FILTER (horizon = 11) AS mtt_rk_11
FROM rounded
GROUP BY ALL
