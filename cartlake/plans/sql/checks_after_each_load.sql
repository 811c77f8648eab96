-- The checks that fail after each date's load, at a volume threshold of 0, and the totals then.
WITH states AS (
    SELECT ingestion_date, count(order_id) AS items, sum(price) AS revenue,
           count(order_id) - count(order_date_key) AS undated,
           count(*) FILTER (review_score < 1 OR review_score > 5) AS misrated,
           (SELECT coalesce(list(DISTINCT table_name), []) FROM gold_rows g
            WHERE g.ingestion_date <= d.ingestion_date) AS filled
    FROM batch_dates d LEFT JOIN fact_after_each_load ON as_of = ingestion_date
    GROUP BY ingestion_date
)
SELECT ingestion_date, items, revenue,
       list_where([1, 2, 3, 4, 5, 6, 7, 11, 16],
                  ['dim_location' NOT IN filled, 'dim_customer' NOT IN filled, 'dim_seller' NOT IN filled,
                   'dim_product' NOT IN filled, 'dim_time' NOT IN filled, items = 0, items = 0,
                   undated > 0, misrated > 0]) AS failed
FROM states
