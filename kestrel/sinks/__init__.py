"""Writers for result tables, quarantine tables and text reports."""
