"""Buyer-supplier network analysis and collusion indicators for related suppliers."""
