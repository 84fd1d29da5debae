SELECT plan, min(id_reservation_onu) AS deciding_reservation, if(decided, 'ROUTER', 'BRIDGE') AS service_mode,
       count(*) FILTER (routes) AS routers, count(*) FILTER (NOT routes) AS bridges,
       count(*) FILTER (routes <> decided) AS flipped, flipped / count(*) AS flipped_share
FROM (
    SELECT *, first_value(routes) OVER (PARTITION BY plan ORDER BY id_reservation_onu) AS decided
    FROM subscriptions
    WHERE id_onu_profile IN (SELECT id_onu_profile FROM bridge WHERE host = 'ppp' AND vlan IS NOT NULL)
)
GROUP BY plan, decided
