"""Readers of the input tables and the target stores that loads append to."""
