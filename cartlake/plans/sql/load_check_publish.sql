SELECT run.ingestion_date, coalesce(array_to_string(run.failed, ','), '') AS failed_checks,
       clean.ingestion_date AS published_date, clean.items AS published_items,
       clean.revenue::DOUBLE AS published_revenue
FROM checks_after_each_load run
ASOF LEFT JOIN (FROM checks_after_each_load WHERE len(failed) = 0) clean
  ON run.ingestion_date >= clean.ingestion_date
