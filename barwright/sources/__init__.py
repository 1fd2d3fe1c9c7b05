"""Read input tables, downloads and CSV exports, and store layers and intermediate results."""
