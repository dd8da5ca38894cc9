"""The metrics layer: red flags per tender, contract, buyer-year and buyer-supplier month.

Flags are nullable booleans. Null means that the flag could not be evaluated because data or a
cutoff was missing, and is never coerced to false.
"""
