SELECT transaction_date, sum(transaction_amount) AS transaction_amount_sum, count(*) AS transaction_count,
       avg(transaction_amount) AS average_transaction_amount
FROM fact GROUP BY transaction_date
