"""The clean layer: typed rows with exact duplicates removed and buyer and supplier IDs resolved."""
