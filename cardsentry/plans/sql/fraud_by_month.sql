-- Payments and fraud per month and category; repeated rows are one payment.
WITH payments AS (
    SELECT trans_time, category, coalesce(amt, 0) AS amt, max(is_fraud) = 1 AS fraud
    FROM {job_apply_reports}
    GROUP BY cc_num, trans_num, trans_time, category, merchant, amt, merch_lat, merch_long
)
SELECT strftime(trans_time, '%Y-%m') AS month, lower(trim(category)) AS category, count(*) AS n_payments,
       count(*) FILTER (fraud) AS n_fraud, sum(amt) AS amt, coalesce(sum(amt) FILTER (fraud), 0) AS fraud_amt
FROM payments
GROUP BY ALL
