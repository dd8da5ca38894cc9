"""Review tables for investigators: per-contract flags and per-supplier profiles."""
