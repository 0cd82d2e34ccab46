"""Writers: partitioned tables, versioned tables, delimited text, JSON Lines."""
