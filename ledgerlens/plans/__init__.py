"""The banking model built from the generic operators."""
