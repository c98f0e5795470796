"""Column expressions for parsing, text processing, arithmetic and topic record serialization."""
