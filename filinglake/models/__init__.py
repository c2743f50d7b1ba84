"""Regression, clustering and classification models trained on the extracted data."""
