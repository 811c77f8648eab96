WITH people AS (
    SELECT as_of, customer_unique_id,
           strptime(printf('%08d', max(order_date_key)), '%Y%m%d')::DATE AS last_order_date,
           count(DISTINCT order_id) AS frequency, sum(price + freight_value) AS monetary
    FROM fact_after_each_load f
    ASOF JOIN gold_dim_customer c ON c.customer_id = f.customer_id AND as_of >= c.ingestion_date
    WHERE order_date_key IS NOT NULL
    GROUP BY ALL
)
SELECT *, [ntile(5) OVER (PARTITION BY as_of ORDER BY last_order_date DESC, customer_unique_id),
           ntile(5) OVER (PARTITION BY as_of ORDER BY frequency DESC, customer_unique_id),
           ntile(5) OVER (PARTITION BY as_of ORDER BY monetary DESC, customer_unique_id)]::INT[] AS scores
FROM people
