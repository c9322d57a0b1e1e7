SELECT own.hex_id, near.hex_id AS near_id
FROM hex_code AS own JOIN hex_code AS near
  ON greatest(abs(own.hex_q - near.hex_q), abs(own.hex_r - near.hex_r),
              abs(own.hex_q - near.hex_q + own.hex_r - near.hex_r)) <= 1
