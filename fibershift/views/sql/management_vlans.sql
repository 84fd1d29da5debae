SELECT pos, name, (SELECT id FROM target_vlans WHERE service_type = 'MANAGEMENT' ORDER BY pos LIMIT 1)
       AS management_vlan_id
FROM project_onus
