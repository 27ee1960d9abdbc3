"""Partition and cluster tables, and measure the effect on scan size."""
