SELECT page_id, (place - 1)::INT AS position, instance_id, time_ms, datapoints,
       cells[place] AS cells
FROM (SELECT *, generate_subscripts(times, 1) AS place, unnest(times) AS time_ms FROM sample_pages)
WHERE time_ms IS NOT NULL
