-- The 20 categories with the highest loss rate per feature and horizon, among those with 30 rows or more.
SELECT *, CAST(rank() OVER riskiest_first AS INTEGER) AS position
FROM fit_category_encodings
WHERE category IS NOT NULL AND row_count >= 30
WINDOW riskiest_first AS (PARTITION BY feature, horizon ORDER BY loss_rate DESC, row_count DESC, category)
QUALIFY position <= 20
