SELECT DISTINCT sap_id, shift_date, shift_code, true AS signed_up
FROM shift_registration SEMI JOIN shift_data USING (shift_code)
WHERE sap_id IS NOT NULL AND shift_date IS NOT NULL
