"""Table schemas, readers, writers and request-payload parsing."""
