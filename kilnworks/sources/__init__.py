"""Sources and sinks: lake tables, landing JSON, staging CSV, path tables, JDBC."""
