-- Each device with the first customer code that it inherits.
SELECT device_id,
       [p.value FOR p IN inherited_properties IF p.name = 'cmdb.customer_code'][1] AS customer_code
FROM devices
