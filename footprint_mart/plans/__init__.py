"""Batch jobs that land raw data and load, repair and export the warehouse."""
