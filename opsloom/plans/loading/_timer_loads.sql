-- Every timer delivery as raw values, with the stamp of the load that it belongs to.
SELECT delivery_id, nullif(COLUMNS(* EXCLUDE (delivery_id, polled_at))['value'], ''),
       polled_at >= '2024-04-15' AS is_later,
       if(is_later, TIMESTAMP '2024-05-10', TIMESTAMP '2024-04-15') AS data_timestamp
FROM sla_records
