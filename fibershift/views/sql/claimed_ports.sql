SELECT id_reservation_onu, mac, nap_code, id_splitter, splitter_code, nap_outlet, port_number FROM paths WHERE complete
