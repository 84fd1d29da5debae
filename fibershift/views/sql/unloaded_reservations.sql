FROM (
    SELECT id_reservation_onu, nap_code, mac,
           CASE WHEN NOT EXISTS (FROM project_ctos WHERE name = nap_code) THEN 'CTO'
                WHEN NOT EXISTS (FROM project_onus WHERE name = mac) THEN 'ONU' END AS waits_for
    FROM paths WHERE complete
)
WHERE waits_for IS NOT NULL
