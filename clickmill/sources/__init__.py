"""Readers and writers for input tables, CSV and Feather files, and job output stores."""
