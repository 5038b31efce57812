"""Readers for input tables and writers for output tables and exports."""
