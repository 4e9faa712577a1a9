"""Readers for the stored tables, the trade feed and uploaded ZIP archives."""
