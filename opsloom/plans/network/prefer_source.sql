-- uses: sources
SELECT *
FROM sources
WHERE source_name = 'snmp64_if-'
   OR source_name = 'snmpif-'
      AND device_id NOT IN (SELECT device_id FROM sources WHERE source_name = 'snmp64_if-')
