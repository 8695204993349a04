"""DataFrame readers and writers for tables, files, databases and topics."""
