-- Each month's mix of categories against that of the orders before September 2021.
WITH counts AS (
    SELECT feature, category, CAST(date_trunc('month', recorded_at) AS DATE) AS order_month, count(*) AS orders
    FROM order_categories WHERE recorded_at IS NOT NULL GROUP BY ALL),
months AS (SELECT DISTINCT feature, order_month FROM counts WHERE order_month >= DATE '2021-09-01'),
paired AS (
    SELECT feature, months.order_month, category,
           sum(IF(counts.order_month = months.order_month, orders, 0)) AS now,
           sum(IF(counts.order_month < DATE '2021-09-01', orders, 0)) AS baseline
    FROM months JOIN counts USING (feature)
    GROUP BY feature, months.order_month, category),
shares AS (
    SELECT *, abs(now / sum(now) OVER whole - baseline / nullif(sum(baseline) OVER whole, 0)) AS gap
    FROM paired WINDOW whole AS (PARTITION BY feature, order_month))
SELECT feature, order_month,
       CAST(sum(now) AS BIGINT) AS row_count,
       CAST(sum(IF(category IS NULL, now, 0)) AS BIGINT) AS null_rows,
       CAST(sum(IF(category IS NOT NULL AND baseline = 0, now, 0)) AS BIGINT) AS unseen_rows,
       sum(gap) / 2 AS distance
FROM shares
GROUP BY ALL
