"""Pipelines composed from the operators: activity, shipping, air, weather, notices."""
