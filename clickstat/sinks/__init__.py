"""Writers for result files and message topics."""
