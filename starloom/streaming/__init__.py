"""Structured Streaming loads: raw extract files into staging, and live daily totals."""
