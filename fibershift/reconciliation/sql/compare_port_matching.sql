SELECT id_reservation_onu, splitter_no::INT AS splitter_no, 'output port ' || port_number AS sought,
       port.id AS whole_port_id,
       list_filter(ports, lambda x: contains(x.name, sought) AND NOT starts_with(x.name, sought))[1].id
           AS substring_port_id,
       whole_port_id IS DISTINCT FROM substring_port_id AS differs
FROM port_searches
