-- uses: page_records
SELECT page_id, position,
       if(json_type(record -> 'caller') = 'OBJECT', NULL, nullif(record ->> 'caller', ''))
           AS caller,
       nullif(record ->> '$.caller.link', '') AS caller_link,
       nullif(record ->> '$.caller.value', '') AS caller_value,
       nullif(record ->> '$.location.geo.grid', '') AS location_geo_grid,
       nullif(record ->> '$.location.geo.zone', '') AS location_geo_zone,
       nullif(record ->> '$.location.name', '') AS location_name,
       nullif(record ->> 'number', '') AS number,
       nullif(record ->> 'short_description', '') AS short_description,
       nullif(record ->> 'state', '') AS state,
       nullif(record ->> 'sys_created_on', '') AS sys_created_on,
       nullif(record ->> 'sys_id', '') AS sys_id,
       try_cast(record -> 'tags' AS VARCHAR[]) AS tags,
       nullif(record ->> 'u_channel', '') AS u_channel
FROM page_records
WHERE feed = 'snapshot' AND entity = 'incident'
