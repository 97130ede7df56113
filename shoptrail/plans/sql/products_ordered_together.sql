WITH baskets AS MATERIALIZED (
    SELECT row_number() OVER () AS basket, list_distinct(ordered_products) AS items
    FROM (SELECT DISTINCT * FROM actions WHERE len(ordered_products) > 0)
), lines AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS support FROM (SELECT basket, unnest(items) AS product FROM baskets)
)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS baskets,
    a.support AS baskets_a, b.support AS baskets_b,
    count(*) * (SELECT count(*) FROM baskets) / (a.support * b.support) AS lift
FROM lines a JOIN lines b ON a.basket = b.basket AND a.product < b.product
GROUP BY a.product, b.product, a.support, b.support HAVING count(*) >= 2
