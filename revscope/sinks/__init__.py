"""Writers for text reports, logs and tables."""
