"""Readers for exported tables, raw log and plan folders, and published reports."""
