"""Readers and writers: typed tables, files, streams and sinks."""
