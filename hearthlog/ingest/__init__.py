"""Ingest raw export records into the stage tables as typed rows."""
