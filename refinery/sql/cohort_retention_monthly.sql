SELECT strftime(c.cohort_month, '%Y-%m') AS cohort,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS month_offset,
       any_value(s.cohort_size) AS cohort_size, count(*) AS active, count(*) / any_value(s.cohort_size) AS retention
FROM (SELECT DISTINCT entity_id, date_trunc('month', transaction_date) AS month FROM fact WHERE transaction_date IS NOT NULL) m
JOIN (SELECT entity_id, min(date_trunc('month', transaction_date)) AS cohort_month FROM fact WHERE transaction_date IS NOT NULL GROUP BY entity_id) c USING (entity_id)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM (
        SELECT entity_id, min(date_trunc('month', transaction_date)) AS cohort_month FROM fact WHERE transaction_date IS NOT NULL GROUP BY entity_id)
      GROUP BY cohort_month) s USING (cohort_month)
GROUP BY 1, 2
