SELECT id AS internet_service_id, name, management_vlan_id, 'RESIDENTIAL' AS category, 'ROUTER,WIFI' AS services_type,
       true AS enabled, management_vlan_id IS NOT NULL AS ready
FROM target_services,
(SELECT arg_min(id, pos) AS management_vlan_id FROM target_vlans WHERE service_type = 'MANAGEMENT')
WHERE EXISTS (FROM working_project)
