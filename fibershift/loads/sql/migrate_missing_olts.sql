SELECT id AS id_olt, ip AS ip_address, 201 AS status, 'ACCEPTED' AS outcome
FROM olt o
WHERE id IN (SELECT id_olt FROM reservation_onu) AND NOT EXISTS (FROM target_olts t WHERE t.ip_address = o.ip)
  AND EXISTS (FROM working_project)
