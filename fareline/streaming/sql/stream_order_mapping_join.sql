SELECT o.record_id AS order_record_id, m.record_id AS mapping_record_id, o.order_id, status, total_fee_display,
       platform, customer_phone_number, cancel_reason
FROM ${cleaned_order_feed} AS o
LEFT JOIN ${cleaned_mapping_feed} AS m
       ON m.order_id = o.order_id
      AND m.exported_at BETWEEN o.exported_at - INTERVAL 24 HOURS AND o.exported_at + INTERVAL 24 HOURS
WHERE o.order_id != ''
