"""Comparisons between territories, for choosing where to investigate.

They count raw rows as published, including duplicates, so anyone can verify them on the portal.
"""
