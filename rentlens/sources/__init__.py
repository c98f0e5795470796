"""Input table sources and their required schemas."""
