"""Readers of the ad log and its side files, and writers of the reports."""
