"""Sources and sinks: CSV files, stored tables and folder listings."""
