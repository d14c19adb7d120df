"""Readers and writers: tables, encoded copies, metric stores and listings."""
