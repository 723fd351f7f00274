"""Multi-step jobs that load, store or publish data. Each is safe to interrupt and rerun."""
