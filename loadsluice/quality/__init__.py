"""Quality metrics for the gate and data providers, and detection of issues the gate misses."""
