"""Readers and writers: stored tables, landed feed payloads, CSV history."""
