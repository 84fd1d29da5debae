SELECT p.id_reservation_onu, if(id_cross_port > 0, nap_outlet, NULL) AS saida_nap, descripcion AS armario
FROM paths p LEFT JOIN armarios ON id = id_armarios AND id_cross_port > 0
