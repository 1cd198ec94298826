"""Table schemas, file readers and writers, and a versioned table with atomic partial updates."""
