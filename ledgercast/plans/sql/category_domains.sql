-- Every category with how often and when it was seen.
SELECT feature, category, count(*) AS row_count,
       CAST(min(recorded_at) AS DATE) AS first_seen, CAST(max(recorded_at) AS DATE) AS last_seen
FROM order_categories
GROUP BY ALL
