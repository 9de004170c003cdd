-- The class balance per horizon, before and after trimming.
WITH members AS (
    SELECT 'all' AS population, horizon, is_loss FROM labelled_orders
    UNION ALL
    SELECT 'kept', horizon, is_loss FROM labelled_orders JOIN trim_outlier_orders USING (order_id) WHERE kept),
counts AS (
    SELECT population, horizon, count(is_loss) AS order_count, count(*) FILTER (is_loss = 1) AS loss_count
    FROM (SELECT horizon, unnest(['all', 'kept']) AS population FROM horizons)
    LEFT JOIN members USING (population, horizon)
    GROUP BY ALL)
SELECT *, IF(loss_count IN (0, order_count), 1, (order_count - loss_count) / loss_count) AS loss_weight FROM counts
