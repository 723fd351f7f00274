"""Data mining jobs: patient deduplication, provider handovers, diagnosis co-occurrence and sketches."""
