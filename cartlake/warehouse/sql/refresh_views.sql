SELECT 'vw_monthly_revenue' AS view_name, count(*) AS row_count,
       round(coalesce(sum(gross_revenue), 0), 2) AS revenue
FROM monthly_revenue
UNION ALL SELECT 'vw_sales_by_region', count(*), round(coalesce(sum(total_revenue), 0), 2)
          FROM sales_by_region
UNION ALL SELECT 'vw_seller_performance', count(*), round(coalesce(sum(total_revenue), 0), 2)
          FROM seller_performance
UNION ALL SELECT 'vw_product_performance', count(*), round(coalesce(sum(total_revenue), 0), 2)
          FROM product_performance
UNION ALL SELECT 'vw_customer_rfm', count(*), round(coalesce(sum(monetary), 0), 2) FROM customer_rfm
