SELECT CASE grouping(r.id_olt, cardpon, portpon) WHEN 0 THEN 'PORT' WHEN 1 THEN 'SLOT' WHEN 3 THEN 'OLT' ELSE 'ALL' END
       AS level,
       r.id_olt, cardpon, portpon, count(*) AS onus, count(DISTINCT id_usuarios) AS users,
       coalesce(sum(b.bw_down), 0)::BIGINT AS bw_down, coalesce(sum(b.bw_up), 0)::BIGINT AS bw_up
FROM reservation_onu r
LEFT JOIN (FROM bridge WHERE host = 'ppp' QUALIFY id = min(id) OVER (PARTITION BY id_onu_profile)) b
    USING (id_onu_profile)
GROUP BY ROLLUP (r.id_olt, cardpon, portpon)
