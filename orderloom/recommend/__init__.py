"""Recommenders that need no training, and evaluation metrics for all recommenders."""
