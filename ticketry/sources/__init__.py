"""Readers and writers: ticket exports, decision files, model tables, requests and reports."""
