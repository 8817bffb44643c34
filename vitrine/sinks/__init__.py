"""Writers for history tables and report exports."""
