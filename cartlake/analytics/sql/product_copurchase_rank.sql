WITH RECURSIVE links AS (
    SELECT a.product_id AS source, b.product_id AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.product_id) AS share
    FROM basket_members a JOIN basket_members b ON a.order_id = b.order_id AND a.product_id != b.product_id
    GROUP BY a.product_id, b.product_id
), nodes AS (
    SELECT source AS product_id, count(*) AS neighbours, count(*) OVER () AS n FROM links GROUP BY source
), ranks(step, product_id, n, score) AS (
    SELECT 0, product_id, n, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, target, n, 0.15::DOUBLE / n + 0.85 * sum(score * share)
    FROM ranks JOIN links ON source = product_id
    WHERE step < 20
    GROUP BY step, target, n
)
SELECT product_id, neighbours, score FROM ranks JOIN nodes USING (product_id) WHERE step = 20
