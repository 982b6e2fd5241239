"""Analytic operators: lazy DataFrame-to-DataFrame functions."""
