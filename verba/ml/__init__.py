"""Campaign feature encoding, forest training, tuning and persistence."""
