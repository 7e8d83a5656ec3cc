"""Readers and writers: feed tables, contracts, XML and JSON Lines files, JSON sinks."""
