"""Composite jobs: the daily load stages, their runners and the dashboard."""
