"""Data sources: stored tables, directories and the paginated portfolio service."""
