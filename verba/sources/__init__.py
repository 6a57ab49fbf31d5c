"""Readers of raw export lines and typed tables; report and table writers."""
