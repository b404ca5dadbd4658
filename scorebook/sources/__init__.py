"""Readers and writers: every table enters and leaves a job through here."""
