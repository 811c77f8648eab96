WITH cells AS (
    SELECT entity, ingestion_date,
           [CASE WHEN column_names[place] = 'order_item_id' THEN raw_values[place] ELSE typed_values[place] END
            FOR place IN generate_series(1, len(column_names))] AS silver_values
    FROM entity_rows
), kept AS (
    SELECT entity, ingestion_date, count(*) AS copies,
           CASE WHEN entity IN ('geolocation', 'category_translation') THEN 1 ELSE count(*) END AS written,
           len(silver_values) - list_count(silver_values) AS nulls
    FROM cells
    GROUP BY entity, ingestion_date, silver_values
)
SELECT entity, ingestion_date, sum(copies)::BIGINT AS rows_in, sum(written)::BIGINT AS rows_out,
       sum(written * nulls)::BIGINT AS null_cells
FROM kept
GROUP BY entity, ingestion_date
