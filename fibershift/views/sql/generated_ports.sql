SELECT id_splitter, if(n = 0, 'input ', 'output ') || n AS name, if(n = 0, 'INPUT', 'OUTPUT') AS type,
       'AVAILABLE' AS status
FROM splitter JOIN armarios ON id = id_armario, unnest(range(coalesce(salidas, 2) + 1)) ports(n)
