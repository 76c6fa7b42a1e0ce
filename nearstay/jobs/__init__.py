"""File-based batch jobs. They write only to new directories and never overwrite existing data."""
