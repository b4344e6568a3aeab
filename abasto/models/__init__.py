"""Predictive models for planning. Each model reports its error on held-out data."""
