WITH fields AS (
    SELECT feed_id, fetched_at, unnest(json_keys(place)) AS field,
        lower(unnest(json_type(place, '$.*'))) AS kind
    FROM $polled_places
)
SELECT field,
    CASE WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
        WHEN kind = 'varchar' THEN 'string' ELSE kind END AS json_type,
    count(*) AS places, count(DISTINCT feed_id) AS feeds,
    min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM fields
GROUP BY ALL
