-- The features with their number of categories.
SELECT feature, feature_no, count(row_count) AS cardinality, count(row_count) < 1000000 AS selected
FROM features LEFT JOIN category_domains USING (feature)
GROUP BY ALL
