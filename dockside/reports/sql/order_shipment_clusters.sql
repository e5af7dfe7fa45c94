WITH RECURSIVE links AS (
    SELECT DISTINCT upper(trim(shipment_id, ' ')) AS shipment_id,
        upper(trim(order_id, ' ')) AS order_id
    FROM shipping_feed WHERE shipment_id IS NOT NULL AND order_id IS NOT NULL
), neighbours AS (
    SELECT DISTINCT a.shipment_id AS here, b.shipment_id AS there
    FROM links a JOIN links b USING (order_id)
), reach (shipment_id, reached) AS (
    FROM neighbours
    UNION
    SELECT shipment_id, there FROM reach JOIN neighbours ON here = reached
), members AS (
    SELECT shipment_id, min(reached) AS cluster_id FROM reach GROUP BY ALL
), clusters AS (
    SELECT cluster_id, count(DISTINCT shipment_id) AS cluster_shipments,
        count(DISTINCT order_id) AS cluster_orders
    FROM members JOIN links USING (shipment_id) GROUP BY ALL
)
SELECT * FROM members JOIN clusters USING (cluster_id)
