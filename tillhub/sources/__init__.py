"""Sources and sinks: landed CSV, catalog listings, text tables, versioned tables, hub."""
