"""Predictive models that let consultants and managers act before a quarter closes."""
