"""Learn weights, thresholds, calibration, word vectors and categories from matches and verdicts."""
