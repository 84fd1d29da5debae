SELECT id_troncales_nap, id_armarios, codigo FROM troncales_nap WHERE id_armarios IS NOT NULL
