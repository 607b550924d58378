"""Partition queries across all datasets: calendars, names, sizes and gaps."""
