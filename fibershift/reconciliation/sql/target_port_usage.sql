SELECT cto_pos, splitter_no::INT AS splitter_no, port_no::INT AS port_no, port.id AS port_id, port.name AS port_name,
       output_number,
       (SELECT count(*) FROM paths WHERE nap_code = cto_name AND splitter_code = name
           AND nap_outlet - 1 = output_number)
           AS claims
FROM (
    SELECT *, try_cast(regexp_extract(port.name, 'output port (\d+)', 1) AS BIGINT) AS output_number
    FROM (
        SELECT cto_pos, cto_name, splitter_no, item.name, generate_subscripts(item.ports, 1) AS port_no,
               unnest(item.ports) AS port
        FROM cto_splitters
    )
)
