"""Segmentation, prediction and forecasting models trained on onboarding and spending data."""
