"""Jobs that load precomputed rows, track their history, and export tables for bulk loaders."""
