SELECT id_nap, codigo FROM nap ORDER BY id_nap
