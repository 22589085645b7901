"""Data quality checks that find errors in manually entered logs and quarantine invalid rows for repair."""
