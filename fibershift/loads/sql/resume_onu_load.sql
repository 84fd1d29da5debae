WITH due AS (
    SELECT mac, min(id_reservation_onu) AS id_reservation_onu
    FROM paths
    WHERE mac <> '' AND nap_code IN (SELECT name FROM project_ctos)
      AND id_onu_type IN (SELECT t.id FROM onu_type t JOIN target_onu_types m ON m.model = t.name)
    GROUP BY mac
)
SELECT mac, id_reservation_onu, count(call_id) AS attempts, last(status ORDER BY sent_at, call_id) AS last_status,
       CASE WHEN bool_or(accepted) THEN 'ACCEPTED'
            WHEN mac IN (SELECT name FROM project_onus) THEN 'PRESENT'
            WHEN count(call_id) > 0 THEN 'RETRY'
            ELSE 'SEND' END AS action
FROM due LEFT JOIN (FROM calls WHERE method = 'POST' AND resource = 'onus') ON ref = mac
GROUP BY mac, id_reservation_onu
