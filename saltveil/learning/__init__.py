"""Models trained on curated columns and catalog names, never on personal data values."""
