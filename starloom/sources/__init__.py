"""Sources and sinks: staging tables, raw extract files, spreadsheets, versioned table stores."""
