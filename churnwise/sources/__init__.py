"""Readers and writers: declared-schema table scans, CSV, JDBC, saved stages,
versioned publication, reports and extracts."""
