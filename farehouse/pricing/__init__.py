"""Fare-band thresholds, classifiers, scoring and monitoring."""
