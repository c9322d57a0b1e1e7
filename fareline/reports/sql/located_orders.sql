-- The order rows with the cells of their two addresses; null where a ward has no cell.
SELECT placed.*, pickups.hex_id AS pickup_hex, dropoffs.hex_id AS dropoff_hex
FROM (
    SELECT *, [regexp_replace(split_part(address, ',', -1), '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
               FOR address IN [pickup_address, dropoff_address]] AS wards
    FROM ${typed_orders}
) AS placed
LEFT JOIN hex_code AS pickups ON pickups.ward = wards[1]
LEFT JOIN hex_code AS dropoffs ON dropoffs.ward = wards[2]
