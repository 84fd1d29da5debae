SELECT id_usuarios,
       'NOME:' || nombre || ' | APELIDO:' || apellido || ' | ENDERECO:' || direccion || ' | CLIENTE:' || n_cliente
           AS user_label
FROM usuarios
