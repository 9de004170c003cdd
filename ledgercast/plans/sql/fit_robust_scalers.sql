-- The median and interquartile range of the target and every feature, per horizon and sign.
WITH signed AS (SELECT horizon, unnest(['POS', 'NEG']) AS sign FROM horizons),
wanted AS (
    SELECT *, unnest(['target'] || (SELECT list(feature) FROM encoding_catalog WHERE selected)) AS col_name
    FROM signed),
quartiles AS (
    SELECT horizon, sign, col_name, count(value) AS row_count, quantile_cont(value, [0.25, 0.5, 0.75]) AS q
    FROM wanted LEFT JOIN regressor_values USING (horizon, sign, col_name)
    GROUP BY ALL)
SELECT horizon, sign, col_name, row_count, coalesce(q[2], 0) AS center, IF(q[3] - q[1] > 1e-11, q[3] - q[1], 1) AS scale
FROM quartiles
