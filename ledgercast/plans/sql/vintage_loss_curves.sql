-- Each month's labelled orders, followed over their first bills.
SELECT CAST(date_trunc('month', recorded_date) AS DATE) AS order_month, horizon,
       count(*) AS order_count,
       count(*) FILTER (bills = horizon) AS mature_orders,
       count(account.risk) AS known_orders,
       count(*) FILTER (account.risk < 0) AS loss_orders,
       loss_orders / nullif(known_orders, 0) AS loss_rate,
       CAST(sum(account.risk) AS DOUBLE) / known_orders AS mean_risk
FROM labelled_orders JOIN exact_account_risk account USING (account_id, horizon)
GROUP BY 1, 2
