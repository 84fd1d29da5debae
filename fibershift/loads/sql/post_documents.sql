SELECT id_reservation_onu, coalesce(mac, '') AS name,
       CASE WHEN regexp_full_match(mac, '([0-9A-F]{2}:){5}[0-9A-F]{2}') THEN 201 WHEN mac IS NOT NULL THEN 422 END
           AS status,
       CASE status WHEN 201 THEN 'ACCEPTED' WHEN 422 THEN 'REJECTED' ELSE 'FAILED' END AS outcome,
       if(mac IS NULL, 'ConnectionError: no reply to a document without macAddress', NULL) AS error
FROM reservation_onu
