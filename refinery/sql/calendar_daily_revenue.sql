SELECT CAST(c.day AS DATE) AS day, coalesce(d.rev, 0.0) AS revenue, coalesce(d.cnt, 0) AS transactions,
       sum(coalesce(d.rev, 0.0)) OVER (ORDER BY c.day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
         / least(7, CAST(c.day AS DATE) - (SELECT min(transaction_date) FROM fact) + 1) AS revenue_7day_calendar,
       d.rev IS NOT NULL AS has_data
FROM (SELECT unnest(generate_series(min(transaction_date)::TIMESTAMP, max(transaction_date)::TIMESTAMP, INTERVAL 1 DAY)) AS day FROM fact) c
LEFT JOIN (SELECT transaction_date, sum(transaction_amount) AS rev, count(*) AS cnt FROM fact
           WHERE transaction_date IS NOT NULL GROUP BY transaction_date) d ON CAST(c.day AS DATE) = d.transaction_date
