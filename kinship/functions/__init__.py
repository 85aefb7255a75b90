"""Column-level helpers: percentiles, address checks, dates and settings."""
