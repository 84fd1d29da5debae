WITH holders AS (
    SELECT username, id_usuario, count(*) AS accounts
    FROM (SELECT username, id_usuario FROM reservation_pppoe UNION ALL SELECT username, id_usuario FROM late_pppoe)
    WHERE username <> '' AND id_usuario IN (SELECT id_usuarios FROM usuarios)
    GROUP BY ALL
),
routed AS (SELECT id_usuarios, count(DISTINCT id_reservation_onu) AS n FROM activations WHERE is_router GROUP BY ALL)
SELECT username, id_usuario AS id_usuarios, accounts, count(*) OVER same_name AS users, coalesce(n, 0) AS routers,
       n IS NOT NULL AND count(n) OVER same_name > 1 AS clash
FROM holders LEFT JOIN routed r ON r.id_usuarios = id_usuario
WINDOW same_name AS (PARTITION BY username)
QUALIFY users > 1
