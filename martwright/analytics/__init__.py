"""Data mart analytics beyond the standard reports."""
