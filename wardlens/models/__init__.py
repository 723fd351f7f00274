"""Predictive, explanatory and segmentation models. All training and scoring runs on Spark."""
