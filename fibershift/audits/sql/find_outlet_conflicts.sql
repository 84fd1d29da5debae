SELECT id_reservation_onu, nap_code, splitter_code, nap_outlet AS salida, count(*) OVER port AS claimants,
       row_number() OVER queue AS claim_no, min(id_reservation_onu) OVER port AS first_reservation,
       coalesce(mac = first_value(mac) OVER queue, false) AS same_mac
FROM paths
WHERE nap_code IS NOT NULL AND splitter_code IS NOT NULL AND nap_outlet IS NOT NULL
WINDOW port AS (PARTITION BY nap_code, splitter_code, nap_outlet),
       queue AS (PARTITION BY nap_code, splitter_code, nap_outlet ORDER BY id_reservation_onu)
QUALIFY claimants > 1
