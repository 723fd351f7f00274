"""Data quality checks that validate the constraints in ``wardlens.schema`` using Spark."""
