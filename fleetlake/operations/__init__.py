"""Operational worklists and reports for tracker shipping, installation and payments."""
