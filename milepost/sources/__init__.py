"""Readers for the data lake and writers for tables, folders and exports."""
