"""Batch jobs that update the warehouse or publish from it. Interrupted loads and calculations are safe to rerun."""
