SELECT order_id, sap_contract_type, sap_id, status, service_type, service_name, payment_method, pickup_city,
       store_name, pickup_address, dropoff_address, created_at, ordered_at, completed_at, total_fee_display,
       total_pay_display
FROM ${typed_orders}
