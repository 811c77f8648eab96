WITH keys AS (
    SELECT entity, ingestion_date, key, list_count(key) = len(key) AS filled, count(*) AS copies,
           count(DISTINCT content_rank) AS variants, min(content_rank) AS smallest,
           lag(min(content_rank)) OVER (PARTITION BY entity, key ORDER BY ingestion_date) AS previous
    FROM entity_rows
    WHERE entity != 'geolocation'
    GROUP BY entity, ingestion_date, key
)
SELECT entity, ingestion_date, sum(copies)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (NOT filled), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (filled) AS key_count,
       count(*) FILTER (filled AND copies > 1) AS repeated_keys,
       count(*) FILTER (filled AND variants > 1) AS conflicting_keys,
       count(*) FILTER (filled AND previous IS NULL) AS new_keys,
       count(*) FILTER (filled AND previous != smallest) AS changed_keys,
       count(*) FILTER (filled AND previous = smallest) AS unchanged_keys
FROM keys
GROUP BY entity, ingestion_date
