"""Writers for files, tables and external stores. Existing paths are never overwritten."""
