SELECT id_nap, codigo AS name, comentario AS note, 'MANUAL' AS origin FROM nap
