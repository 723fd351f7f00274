"""Reproducible synthetic hospital data of any size."""
