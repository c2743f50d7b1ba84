"""Writers that publish tables and CSV exports atomically."""
