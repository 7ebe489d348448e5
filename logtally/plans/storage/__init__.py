"""Storage of logs and derived tables: export, archival, retention and incremental updates."""
