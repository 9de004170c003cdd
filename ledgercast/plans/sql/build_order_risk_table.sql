-- Each resolved order with its account's risk, one column per horizon.
SELECT order_id, account_id,
       max(risk) FILTER (horizon = 1) AS mtt_rk_01,
       max(risk) FILTER (horizon = 2) AS mtt_rk_02,
       max(risk) FILTER (horizon = 3) AS mtt_rk_03,
       max(risk) FILTER (horizon = 4) AS mtt_rk_04,
       max(risk) FILTER (horizon = 5) AS mtt_rk_05,
       max(risk) FILTER (horizon = 6) AS mtt_rk_06,
       max(risk) FILTER (horizon = 7) AS mtt_rk_07,
       max(risk) FILTER (horizon = 8) AS mtt_rk_08,
       max(risk) FILTER (horizon = 9) AS mtt_rk_09,
       max(risk) FILTER (horizon = 10) AS mtt_rk_10,
       max(risk) FILTER (horizon = 11) AS mtt_rk_11
FROM resolve_order_accounts JOIN account_risk_by_horizon USING (account_id)
GROUP BY ALL
