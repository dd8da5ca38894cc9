"""Models trained on single bidding, the best-validated indicator of restricted competition."""
