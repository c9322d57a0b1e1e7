-- The members of the star schema's dimensions, without their keys.
SELECT dimension, member, count(*) AS fact_rows, sum(gmv_raw) AS gmv
FROM ${fact_orders} UNPIVOT INCLUDE NULLS (
    member FOR dimension IN (sap_id, customer_phone_number, service_name, payment_method, platform, cancel_reason)
)
GROUP BY ALL
