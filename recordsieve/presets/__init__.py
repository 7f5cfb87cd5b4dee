"""Table specs, thresholds and allowed values for the biochar records."""
