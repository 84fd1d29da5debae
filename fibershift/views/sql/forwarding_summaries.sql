SELECT id_reservation_onu,
       string_agg(concat('IP ', target_ip, ' - MASK ', target_netmask, ' - FROM ', external_port_from, ':',
           external_port_to,
                         ' - TO ', internal_port_from, ':', internal_port_to, ' - PROTOCOL ', protocol, ' | '),
                  '' ORDER BY id) AS forwarding
FROM forwarding_configuration WHERE id_reservation_onu IS NOT NULL GROUP BY id_reservation_onu
