"""Inputs: typed extract tables, CSV extracts and raw delivery lines."""
