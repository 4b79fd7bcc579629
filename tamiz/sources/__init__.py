"""Sources and sinks: input tables, CSV files, named files and stored tables."""
