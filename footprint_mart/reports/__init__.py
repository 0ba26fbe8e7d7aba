"""Dashboard views, rankings and trends over the star schema and the meter readings."""
