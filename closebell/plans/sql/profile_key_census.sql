-- uses: payload_objects, payload_entries
SELECT key AS key_name,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(type)
            ELSE 'number' END AS json_type,
       count(*) AS n_payloads, count(*) / (SELECT count(*) FROM payload_objects) AS share,
       min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen
FROM payload_entries
GROUP BY key_name, json_type
