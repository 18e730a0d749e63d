"""Data sources and sinks: tables, landing directories and remote services."""
