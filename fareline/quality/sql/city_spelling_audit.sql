SELECT pickup_city, count(*) AS n_rows, sum(total_fee_display) AS gmv, in_region,
       NOT in_region AND regexp_matches(
           translate(strip_accents(lower(coalesce(pickup_city, ''))), 'đð', 'dd'),
           'da[\t-\r\x{85}\p{Z}]+nang|quang[\t-\r\x{85}\p{Z}]+nam') AS missed
FROM ${typed_orders}
GROUP BY pickup_city, in_region
