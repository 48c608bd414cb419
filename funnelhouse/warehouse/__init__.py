"""The star schema: table models, storage and incremental loading."""
