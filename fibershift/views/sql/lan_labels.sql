SELECT id, concat('IP: ', local_ip, ' - MASK: ', subnetmask, ' - START: ', dhcp_iprange_start, ' - END: ',
       dhcp_iprange_end) AS lan
FROM lan_configuration_onu
