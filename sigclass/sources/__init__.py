"""Inputs and outputs: the workload tables, numbered text lines, class CSV
files, and the message log as a table, a stream or a publish target."""
