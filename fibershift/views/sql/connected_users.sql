SELECT id_usuarios, EXISTS (FROM reservation_onu r WHERE r.id_usuarios = u.id_usuarios) AS has_terminal FROM usuarios u
