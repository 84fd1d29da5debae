SELECT id_usuarios, left(concat(nombre, ' ', apellido), 30) AS onu_description FROM usuarios
