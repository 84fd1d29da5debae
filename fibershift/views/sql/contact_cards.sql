SELECT id_usuarios,
       to_json({'contract': n_cliente, 'name': {'given': nombre, 'family': apellido},
                'contacts': [{'type': 'EMAIL', 'value': email}, {'type': 'PHONE', 'value': telefono}]})::VARCHAR AS card
FROM usuarios
