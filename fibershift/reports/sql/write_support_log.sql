SELECT call_id,
       CASE resource WHEN 'olt' THEN 'OLTs_ONUs' WHEN 'ctos' THEN 'CTOs' WHEN 'onus' THEN 'ONUs' WHEN 'fibers'
           THEN 'FIBERs'
                     WHEN 'vlan' THEN 'VLAN' WHEN 'internet-service' THEN 'SERVICO_INTERNET'
                     WHEN 'servicepackage' THEN 'SERVICO_PACOTE' WHEN 'activity' THEN 'CENTRAL_ATIVACAO'
                     ELSE 'WARNING' END AS section,
       ref, status
FROM calls WHERE NOT accepted
