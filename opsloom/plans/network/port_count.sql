-- uses: sources
SELECT device_id,
       CASE WHEN wide > 0 THEN 'snmp64_If-' WHEN narrow > 0 THEN 'snmpIf-' END AS port_source,
       if(wide > 0, wide, narrow) AS ports, if(wide > 0, narrow, 0) AS ignored_ports
FROM (
    SELECT device_id, count(*) FILTER (source_name = 'snmp64_if-') AS wide,
           count(*) FILTER (source_name = 'snmpif-') AS narrow
    FROM devices LEFT JOIN sources USING (device_id)
    GROUP BY device_id
)
