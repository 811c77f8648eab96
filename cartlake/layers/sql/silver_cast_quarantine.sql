WITH cells AS (
    SELECT entity, ingestion_date, unnest(column_names) AS column_name, unnest(raw_values) AS raw_value,
           unnest(typed_values) AS typed_value
    FROM entity_rows
)
SELECT entity, ingestion_date, column_name, raw_value, count(*) AS occurrences
FROM cells
WHERE raw_value IS NOT NULL AND typed_value IS NULL
GROUP BY ALL
