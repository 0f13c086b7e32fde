"""Sources and sinks: raw extracts, CSV files, snapshot tables, landing lines."""
