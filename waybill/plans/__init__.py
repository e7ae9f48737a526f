"""Batch jobs of the trip logbook and their entry points over a folder of tables."""
