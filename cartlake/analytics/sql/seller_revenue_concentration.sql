WITH sellers AS (
    SELECT seller_id, sum(price) AS own, row_number() OVER ranking AS place,
           sum(sum(price)) OVER ranking AS so_far, sum(sum(price)) OVER () AS total
    FROM final_fact
    GROUP BY seller_id
    WINDOW ranking AS (ORDER BY sum(price) DESC, seller_id)
)
SELECT seller_id, place, own::DOUBLE AS revenue, so_far::DOUBLE AS cumulative_revenue,
       so_far::DOUBLE / nullif(total, 0)::DOUBLE AS cumulative_share,
       CASE WHEN so_far - own < total * 0.80 THEN 'A'
            WHEN so_far - own < total * 0.95 THEN 'B'
            ELSE 'C' END AS tier
FROM sellers
