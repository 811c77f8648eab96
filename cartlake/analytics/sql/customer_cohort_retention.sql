WITH orders AS (
    SELECT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS bought,
           min(bought) OVER (PARTITION BY customer_unique_id) AS cohort_month
    FROM current_order JOIN current_customer USING (customer_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
      AND customer_unique_id IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM orders GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, bought)::INT AS months_since,
       count(DISTINCT person) AS active_people, count(*) AS order_count, cohort_size,
       count(DISTINCT person) / cohort_size AS retention
FROM orders JOIN sizes USING (cohort_month)
GROUP BY cohort_month, bought, cohort_size
