"""Readers and writers: raw drops, bronze landing, stored tables and logs."""
