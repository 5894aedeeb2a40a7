"""Models fitted on clean order lines: feature encoding, clustering and prediction."""
