-- uses: page_records
SELECT page_id, position,
       nullif(record ->> 'asset_tag', '') AS asset_tag,
       nullif(record ->> 'cost', '') AS cost,
       nullif(record ->> 'install_status', '') AS install_status,
       nullif(record ->> '$.model.maker.country', '') AS model_maker_country,
       nullif(record ->> '$.model.maker.name', '') AS model_maker_name,
       nullif(record ->> '$.model.name', '') AS model_name,
       if(json_type(record -> 'owned_by') = 'OBJECT', NULL, nullif(record ->> 'owned_by', ''))
           AS owned_by,
       nullif(record ->> '$.owned_by.link', '') AS owned_by_link,
       nullif(record ->> '$.owned_by.value', '') AS owned_by_value,
       nullif(record ->> 'sys_created_on', '') AS sys_created_on,
       nullif(record ->> 'sys_id', '') AS sys_id
FROM page_records
WHERE feed = 'snapshot' AND entity = 'asset'
