"""Readers and writers for input tables, report directories, CSV handoff files and the warehouse."""
