"""Normalised data model: lookups, entities, integrity checks, history and identity resolution."""
