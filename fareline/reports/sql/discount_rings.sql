WITH RECURSIVE links AS (
    SELECT sap_id, customer_phone_number AS phone
    FROM raw_orders_all JOIN raw_mapping_all USING (order_id)
    WHERE status = 'COMPLETED' AND discount > 0 AND '' NOT IN (order_id, sap_id, customer_phone_number)
    GROUP BY ALL
    HAVING count(DISTINCT order_id) >= 3
),
reached (origin, sap_id) AS (
    SELECT sap_id, sap_id FROM links
    UNION
    SELECT origin, other.sap_id
    FROM reached JOIN links USING (sap_id) JOIN links AS other USING (phone)
    WHERE origin < other.sap_id
),
drivers AS (SELECT sap_id, min(origin) AS ring_id FROM reached GROUP BY sap_id),
members AS (
    SELECT 'driver' AS member_type, sap_id AS member_id, ring_id FROM drivers
    UNION
    SELECT 'customer', phone, ring_id FROM drivers JOIN links USING (sap_id)
)
SELECT *, count(*) FILTER (member_type = 'driver') OVER (PARTITION BY ring_id) AS ring_drivers,
       count(*) FILTER (member_type = 'customer') OVER (PARTITION BY ring_id) AS ring_customers
FROM members
