"""Column expressions for JSON payloads, timestamps and text."""
