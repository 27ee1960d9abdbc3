"""Reports on raw trips."""
