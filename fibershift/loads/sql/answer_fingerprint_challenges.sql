SELECT call_id, sent ->> '$.ipAddress' AS ip_address, sent ->> '$.snmpV2Parameters.community' AS snmp_community,
       reply ->> '$.fingerprint' AS fingerprint, sent ->> '$.sshParameters.user' AS ssh_user,
       sent ->> '$.sshParameters.password' AS ssh_password,
       sent ->> '$.sshParameters.privilegedModePassword' AS privileged_password
FROM calls
WHERE method = 'POST' AND resource = 'olt' AND json_type(reply, '$.fingerprint') = 'VARCHAR'
  AND json_type(sent) = 'OBJECT' AND (sent ->> '$.sshParameters.fingerprint') IS NULL
