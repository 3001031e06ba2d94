"""Readers and writers: table folders, the message log, and catalog tables."""
