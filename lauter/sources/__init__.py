"""Sources and sinks: feeds, input tables, JSON folders and output tables."""
