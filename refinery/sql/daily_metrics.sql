SELECT metric_date, daily_active_entities, daily_revenue, transaction_count, valid_records,
       daily_revenue / transaction_count AS average_transaction_value,
       avg(daily_revenue) OVER (ORDER BY metric_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS daily_revenue_7day_avg
FROM (
  SELECT transaction_date AS metric_date, count(DISTINCT entity_id) AS daily_active_entities,
         sum(transaction_amount) AS daily_revenue, count(*) AS transaction_count,
         count(*) FILTER (WHERE is_valid_record) AS valid_records
  FROM fact WHERE transaction_date IS NOT NULL GROUP BY transaction_date
)
ORDER BY metric_date
