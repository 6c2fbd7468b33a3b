"""Run, transfer, validate and migrate recipe-based data projects on Apache Spark."""
