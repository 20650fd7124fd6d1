"""Readers and writers: raw tables, topics, keyed tables, archives, commits, JDBC."""
