"""Sources and sinks: landed pages, raw landed lines, the store, JDBC and CSV backups."""
