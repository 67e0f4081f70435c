"""Data sources and sinks: source tables, stored tables, the ordering site and the chat service."""
