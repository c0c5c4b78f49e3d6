"""Models that impute missing report values or flag the reports most likely to contain errors."""
