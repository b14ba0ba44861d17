-- uses: payload_objects
SELECT src_seq, fetched_at, entry.key, entry.type, entry.value ->> '$' AS text
FROM payload_objects, json_each(answer) AS entry
QUALIFY row_number() OVER (PARTITION BY src_seq, entry.key ORDER BY entry.id DESC) = 1
