FROM (
    SELECT id_reservation_onu, id_nap, cto_nap, id_splitter, id_armario,
           CASE WHEN NOT EXISTS (FROM armarios a WHERE a.id = id_armario) THEN 'NO_CABINET'
                WHEN EXISTS (FROM feeds f WHERE f.id_armarios = id_armario AND f.id_nap = cto_nap) THEN NULL
                WHEN EXISTS (FROM feeds f WHERE f.id_armarios = id_armario AND f.id_nap = p.id_nap) THEN 'SHADOWED_NAP'
                ELSE 'OTHER_CABINET' END AS reason
    FROM paths p JOIN (SELECT id_nap, min(id_nap) OVER (PARTITION BY codigo) AS cto_nap FROM nap) USING (id_nap)
    WHERE complete
)
WHERE reason IS NOT NULL
