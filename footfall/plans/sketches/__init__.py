"""Approximate analytics using bounded-size data sketches."""
