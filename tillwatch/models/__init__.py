"""Scoring, segmentation and forecasting models."""
