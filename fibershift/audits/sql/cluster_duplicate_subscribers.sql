WITH RECURSIVE contacts AS (
    FROM (
        SELECT id_usuarios, lower(trim(email, ' ')) AS contact FROM usuarios WHERE contains(email, '@')
        UNION ALL
        SELECT id_usuarios, regexp_replace(telefono, '\D', '', 'g') AS digits FROM usuarios WHERE length(digits) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
),
reached(id_usuarios, other) AS (
    SELECT id_usuarios, id_usuarios FROM usuarios
    UNION
    SELECT r.id_usuarios, b.id_usuarios
    FROM reached r JOIN contacts a ON a.id_usuarios = r.other JOIN contacts b ON b.contact = a.contact
)
SELECT id_usuarios, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY id_usuarios
