SELECT month, coalesce(sum(transaction_amount) FILTER (WHERE known), 0.0) AS revenue_at_close,
       sum(transaction_amount) AS revenue_final,
       sum(transaction_amount) - coalesce(sum(transaction_amount) FILTER (WHERE known), 0.0) AS restated,
       count(*) FILTER (WHERE NOT known) AS late_rows
FROM (SELECT strftime(transaction_date, '%Y-%m') AS month, transaction_amount,
             coalesce(strptime(ingestion_timestamp, '%Y-%m-%dT%H:%M:%SZ') < date_trunc('month', transaction_date) + INTERVAL 1 MONTH + INTERVAL 5 DAY, false) AS known
      FROM fact WHERE transaction_date IS NOT NULL)
GROUP BY month
