"""Writers for catalog tables, CSV exports and a replica database."""
