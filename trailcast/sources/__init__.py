"""Readers and writers. All readers use an explicit schema, and all writers overwrite their output."""
