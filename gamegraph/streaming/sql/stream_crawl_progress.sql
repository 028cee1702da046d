SELECT date_trunc('hour', fetched_at) AS hour_start, entity, count(*) AS fetches,
       count(*) FILTER (NOT decodes) AS failed,
       sum(if(decodes AND entity = 'group', json_array_length(doc, '$.games'), 0))::BIGINT AS games
FROM decoded_fetches
GROUP BY ALL
