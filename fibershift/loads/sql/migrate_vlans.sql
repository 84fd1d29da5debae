SELECT v.id AS id_lan2lan, regexp_replace(coalesce(v.nombre, ''), '[0-9 @.;"-]', '', 'g') AS name, v.vlan AS vid,
       (SELECT min(o.id_olt) FROM olt_vlan o WHERE o.id_lan2lan = v.id) AS cos,
       CASE WHEN capitals = 'GESTION' THEN 'MANAGEMENT'
            WHEN capitals = 'VOIP' THEN 'TELEPHONY'
            WHEN contains(capitals, 'INTERNET') THEN 'INTERNET'
            ELSE 'DATA' END AS service_type,
       '' AS remarks
FROM (SELECT *, translate(nombre, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS capitals FROM vlan) v
WHERE EXISTS (FROM working_project)
