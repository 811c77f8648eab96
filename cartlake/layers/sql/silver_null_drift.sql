WITH counts AS (
    SELECT entity, ingestion_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count
    FROM (SELECT entity, ingestion_date, unnest(column_names) AS column_name, unnest(typed_values) AS cell
          FROM entity_rows)
    GROUP BY ALL
), compared AS (
    SELECT batch.*, sum(earlier.row_count) AS earlier_rows, sum(earlier.null_count) AS earlier_nulls
    FROM counts batch
    LEFT JOIN counts earlier ON earlier.entity = batch.entity AND earlier.column_name = batch.column_name
                            AND earlier.ingestion_date < batch.ingestion_date
    GROUP BY ALL
)
SELECT entity, ingestion_date, column_name, row_count, null_count,
       null_count / row_count AS null_share, earlier_nulls / earlier_rows AS earlier_share,
       (null_share - earlier_share)
           / nullif(sqrt(pooled * (1 - pooled) * (1 / row_count + 1 / earlier_rows)), 0) AS z_score,
       coalesce(z_score > 3, false) AS is_drift
FROM (SELECT *, (null_count + earlier_nulls) / (row_count + earlier_rows) AS pooled FROM compared)
