WITH RECURSIVE links AS (
    FROM feeds WHERE id_nap IN (SELECT id_nap FROM nap) AND id_armarios IN (SELECT id FROM armarios)
),
neighbours AS (SELECT DISTINCT a.id_armarios AS here, b.id_armarios AS there FROM links a JOIN links b USING (id_nap)),
reached(here, there) AS (
    FROM neighbours
    UNION
    SELECT r.here, n.there FROM reached r JOIN neighbours n ON n.here = r.there
),
waves AS (
    SELECT here AS id_armarios, min(id_nap) AS wave_id, count(DISTINCT id_nap) AS naps,
           count(DISTINCT there) AS cabinets
    FROM reached JOIN links ON links.id_armarios = there GROUP BY here
)
SELECT DISTINCT id_nap, coalesce(wave_id, id_nap) AS wave_id, coalesce(naps, 1) AS wave_naps,
       coalesce(cabinets, 0) AS wave_cabinets
FROM nap LEFT JOIN links USING (id_nap) LEFT JOIN waves USING (id_armarios)
