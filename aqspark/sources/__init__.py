"""Sources and sinks: landed tables, API pages and topic messages."""
