"""Readers and writers: tables, landed JSON lines, CSV, report stores and the click topic."""
