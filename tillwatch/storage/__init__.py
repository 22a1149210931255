"""Storage layer for the warehouse's Parquet tables and shared scratch space."""
