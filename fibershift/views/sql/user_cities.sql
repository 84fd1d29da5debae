SELECT id_usuarios, (SELECT c.nombre FROM ciudades c WHERE c.id = id_ciudad) AS city FROM usuarios
