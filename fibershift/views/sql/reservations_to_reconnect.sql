WITH listed AS (
    SELECT ref FROM calls WHERE method = 'POST' AND resource = 'fibers' AND ref IS NOT NULL
    GROUP BY ref HAVING NOT bool_or(accepted)
)
SELECT id_reservation_onu, mac FROM reservation_onu WHERE mac IN (FROM listed) OR NOT EXISTS (FROM listed)
