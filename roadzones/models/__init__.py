"""Machine learning models that impute missing map attributes."""
