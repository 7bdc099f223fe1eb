"""Batch jobs that load, validate, report on and analyse aerosol observations."""
