"""Sources: the export tables, the file manifest and readers that align cells with headers."""
