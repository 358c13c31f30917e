"""DataFrame-to-DataFrame transformations.

Logs have at-least-once delivery. Operators that count or sum accept the raw log and deduplicate it themselves,
after pruning the columns they do not need.
"""
