-- The label table with a twelfth horizon.
WITH twelfth AS (
    SELECT account_id, CAST(sum(gains) - sum(losses) AS DOUBLE) AS mtt_rk_12
    FROM labelling_bills WHERE bill_no <= 12 GROUP BY ALL)
SELECT * FROM build_order_risk_table LEFT JOIN twelfth USING (account_id)
