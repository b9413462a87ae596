"""Readers: the bookstore's tables, landing-zone files and file formats."""
