"""Finance and operations reports."""
