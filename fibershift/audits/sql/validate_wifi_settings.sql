SELECT id_reservation_onu, wifi_ssid,
       CASE WHEN coalesce(wifi_ssid, '') = '' THEN 'NO_SSID'
            WHEN strlen(wifi_ssid) > 29 THEN 'SSID_TOO_LONG'
            WHEN coalesce(wifi_password, '') = '' THEN 'NO_KEY'
            WHEN NOT regexp_full_match(wifi_password, '[[:print:]]{8,63}|[[:xdigit:]]{64}') THEN 'BAD_KEY'
       END AS problem
FROM terminals
WHERE is_router AND problem IS NOT NULL
