"""Readers, writers and atomic publishing of output folders."""
