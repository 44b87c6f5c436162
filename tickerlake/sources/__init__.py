"""Readers, vendor page parsing and bronze ingestion."""
