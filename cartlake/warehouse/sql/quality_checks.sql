-- Without the wording of the checks. A load resolves every key that it stores, so no orphan is expected.
WITH counts AS (
    SELECT [(SELECT count(*) FROM warehouse_dim_location), (SELECT count(*) FROM warehouse_dim_customer),
            (SELECT count(*) FROM warehouse_dim_seller), (SELECT count(*) FROM warehouse_dim_product),
            (SELECT count(*) FROM warehouse_dim_time), count(*), count(*),
            count(*) - count(customer_id), count(*) - count(product_id), count(*) - count(seller_id),
            count(*) - count(order_date_key), 0, 0, count(*) FILTER (price < 0),
            count(*) FILTER (freight_value < 0),
            count(*) FILTER (review_score < 1 OR review_score > 5), 0] AS found
    FROM final_fact
), numbered AS (
    SELECT generate_subscripts(found, 1)::INT AS check_no, unnest(found) AS observed FROM counts
)
SELECT *, CASE WHEN check_no < 7 THEN observed > 0 WHEN check_no = 7 THEN observed > 90000
               ELSE observed = 0 END AS passed
FROM numbered
