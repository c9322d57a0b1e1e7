SELECT * RENAME (discount AS discount_amount), 1::BIGINT AS rn FROM ${preferred_mapping}
