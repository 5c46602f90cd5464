SELECT entity_id, count(*) AS purchase_days, count(*) - 1 AS gaps,
       (max(day) - min(day)) / (count(*) - 1) AS mean_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days,
       min(day) AS first_day, max(day) AS last_day
FROM (SELECT entity_id, day, day - lag(day) OVER (PARTITION BY entity_id ORDER BY day) AS gap
      FROM (SELECT DISTINCT entity_id, transaction_date AS day FROM fact WHERE transaction_date IS NOT NULL))
GROUP BY entity_id HAVING count(*) >= 2
