WITH rules AS (
    SELECT id, id_reservation_onu, target_ip, external_port_from AS low, coalesce(external_port_to, low) AS high,
           translate(protocol, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS protocol
    FROM forwarding_configuration WHERE external_port_from IS NOT NULL
)
SELECT a.id AS rule_a, b.id AS rule_b, id_reservation_onu, greatest(a.low, b.low) AS overlap_from,
       least(a.high, b.high) AS overlap_to, a.target_ip IS NOT DISTINCT FROM b.target_ip AS same_target
FROM rules a JOIN rules b USING (id_reservation_onu, protocol)
WHERE a.id < b.id AND overlap_from <= overlap_to
