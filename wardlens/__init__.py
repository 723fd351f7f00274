"""Hospital encounter analytics on Spark: ingestion, validation, reporting and incremental report updates."""
