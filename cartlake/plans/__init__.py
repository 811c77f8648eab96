"""Jobs that orchestrate multiple stages for one or more ingestion dates."""
