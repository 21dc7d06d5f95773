"""Vehicle-telemetry landing, publishing and track jobs on Apache Spark."""
