-- uses: sources
SELECT * FROM sources WHERE source_name IN ('hoststatus', 'ping', 'snmp64_if-', 'snmpif-')
