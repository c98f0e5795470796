"""Reports and search queries over the source tables and published topics."""
