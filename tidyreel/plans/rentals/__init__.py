"""Reports on the rental business: directories, catalogue, sales, stock and billing."""
