"""Column expressions for line parsing and formatting, deterministic sampling and UTC time truncation."""
