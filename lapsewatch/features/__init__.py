"""Modelling tables and model inputs, derived from policies and production history."""
