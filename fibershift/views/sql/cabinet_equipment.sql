WITH sized AS (SELECT id_armario, coalesce(salidas, 2) AS outlets, count(*) AS splitters FROM splitter GROUP BY ALL)
SELECT id AS id_armarios, descripcion,
       coalesce((
           SELECT to_json(list(struct_pack(outlets, splitters) ORDER BY outlets))::VARCHAR
           FROM sized WHERE id_armario = id
       ), '[]') AS sizes
FROM armarios
