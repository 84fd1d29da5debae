SELECT id AS pppoe_id,
       if(enable = 1, to_json({'authentication': 'AUTO', 'password': password, 'username': username})::VARCHAR, 'null')
           AS router
FROM reservation_pppoe
