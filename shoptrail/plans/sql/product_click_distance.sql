WITH RECURSIVE clicked AS (
    SELECT click_product_id AS product_id, count(*) AS n FROM actions WHERE click_product_id IS NOT NULL GROUP BY ALL
), reached (product_id, hops, via_product) USING KEY (product_id) AS (
    (SELECT product_id, 0, NULL::BIGINT FROM clicked ORDER BY n DESC, product_id LIMIT 1)
    UNION ALL
    SELECT dst, min(hops) + 1, min(src)
    FROM reached JOIN product_moves ON src = product_id
    WHERE dst NOT IN (SELECT product_id FROM recurring.reached)
    GROUP BY dst
)
SELECT product_id, hops, via_product FROM clicked LEFT JOIN reached USING (product_id)
