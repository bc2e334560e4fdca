"""Readers for lake folders, relational databases, landed documents and exchange-rate responses."""
