WITH parsed AS (
    SELECT id, [local_ip, subnetmask, dhcp_iprange_start, dhcp_iprange_end] AS texts,
           [if(regexp_full_match(t, '\d{1,3}(\.\d{1,3}){3}'), try_cast(string_split(t, '.') AS BIGINT[]),
               NULL) FOR t IN texts]
               AS octets,
           [if(list_max(o) <= 255, (o[1] << 24) + (o[2] << 16) + (o[3] << 8) + o[4], NULL) FOR o IN octets] AS numbers,
           numbers[1] AS gateway, numbers[2] AS mask, numbers[3] AS low, numbers[4] AS high
    FROM lan_configuration_onu
)
SELECT id,
       CASE WHEN len([t FOR t IN texts IF t <> '']) < 4 THEN 'INCOMPLETE'
            WHEN list_count(numbers) < 4 THEN 'MALFORMED'
            WHEN ones IS NULL THEN 'BAD_MASK'
            WHEN low > high THEN 'REVERSED'
            WHEN (low & mask) <> (gateway & mask) OR (high & mask) <> (gateway & mask) THEN 'OUTSIDE_SUBNET'
            WHEN gateway BETWEEN low AND high THEN 'GATEWAY_IN_RANGE'
            WHEN ones <> 24 THEN 'NOT_24'
            ELSE 'OK' END AS verdict,
       ones::INT AS prefix_length,
       (SELECT count(*) FROM reservation_onu WHERE id_lan_configuration_onu = id) AS reservations
FROM parsed LEFT JOIN range(33) masks(ones) ON mask = (1::BIGINT << 32) - (1::BIGINT << (32 - ones))
