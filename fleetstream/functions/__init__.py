"""Column functions: message text and JSON, record ids, distances."""
