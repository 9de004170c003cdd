-- Each replaced order with the end of its chain, found by walking back from every order that is in force.
WITH RECURSIVE successors AS (
    SELECT order_id, first(current_order_id ORDER BY loaded_at DESC, current_order_id DESC) AS successor
    FROM fixed_access WHERE order_id <> current_order_id GROUP BY ALL),
walked AS (
    SELECT order_id, successor AS final_order_id, 1 AS hops
    FROM successors WHERE successor NOT IN (SELECT order_id FROM successors)
    UNION ALL
    SELECT successors.order_id, final_order_id, hops + 1 FROM successors JOIN walked ON successor = walked.order_id)
SELECT order_id, final_order_id, hops, hops IS NULL AS loops FROM successors LEFT JOIN walked USING (order_id)
