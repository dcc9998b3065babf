SELECT device_id, name, display_name
FROM devices
WHERE len([p FOR p IN inherited_properties
           IF p.name = 'cmdb.customer_code' AND p.value = 'CUS999']) > 0
  AND len([p FOR p IN system_properties
           IF p.name = 'system.staticgroups' AND p.value IN ('Network/WAN', 'Network/Stores')]) > 0
