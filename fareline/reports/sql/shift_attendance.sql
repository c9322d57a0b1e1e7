SELECT sap_id, count(signed_up) AS registered, count(*) FILTER (signed_up AND worked) AS attended,
       registered - attended AS missed, count(worked) - attended AS unregistered,
       attended / nullif(registered, 0) AS attendance_rate
FROM (SELECT DISTINCT sap_id, shift_date, shift_code, true AS worked FROM ${shift_orders})
FULL JOIN ${shift_sign_ups} USING (sap_id, shift_date, shift_code)
WHERE sap_id != ''
GROUP BY sap_id
