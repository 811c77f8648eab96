SELECT view_name, outcome, count(*) AS item_count, sum(price)::DOUBLE AS price_total,
       sum(freight_value)::DOUBLE AS freight_total
FROM (
    SELECT price, freight_value,
           CASE WHEN order_status IS DISTINCT FROM 'delivered' THEN 'not_delivered'
                WHEN order_date_key IS NULL THEN 'no_purchase_date'
                ELSE 'shown' END AS vw_monthly_revenue,
           if(customer_zip IS NULL, 'no_customer_location', 'shown') AS vw_sales_by_region,
           if(seller_zip IS NULL, 'no_seller_location', 'shown') AS vw_seller_performance,
           'shown' AS vw_product_performance,
           if(order_date_key IS NULL, 'no_purchase_date', 'shown') AS vw_customer_rfm
    FROM final_fact
) UNPIVOT (outcome FOR view_name IN (
    vw_monthly_revenue, vw_sales_by_region, vw_seller_performance, vw_product_performance, vw_customer_rfm
))
GROUP BY view_name, outcome
