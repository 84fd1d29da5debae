SELECT id AS id_olt, name AS description, ip AS ip_address, '' AS location,
       coalesce(comunidad_write, 'private') AS snmp_community, username AS ssh_user, password AS ssh_password,
       enable_password AS privileged_password
FROM olt
WHERE EXISTS (FROM working_project)
