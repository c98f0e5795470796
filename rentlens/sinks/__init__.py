"""Output sinks: tables with atomic commits, and message topics."""
