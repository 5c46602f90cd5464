, active AS (SELECT DISTINCT entity_id, transaction_date AS d FROM fact WHERE transaction_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(d) FROM active), (SELECT max(d) FROM active), INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, count(DISTINCT entity_id) FILTER (WHERE d = day) AS active_1,
       count(DISTINCT entity_id) FILTER (WHERE d > day - 7) AS active_7, count(DISTINCT entity_id) AS active_30
FROM days LEFT JOIN active ON d <= day AND d > day - 30
GROUP BY day
