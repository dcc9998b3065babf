-- uses: opened_pages, page_records
SELECT page_id, position, p.outcome,
       coalesce(
           if(json_type(record -> 'sys_id') = 'OBJECT', record ->> '$.sys_id.value',
              record ->> 'sys_id'),
           record ->> 'id', record ->> 'task_id'
       ) AS record_key,
       if(json_type(record) = 'OBJECT', len(json_keys(record)), NULL)::INT AS field_count
FROM opened_pages p LEFT JOIN page_records USING (page_id)
