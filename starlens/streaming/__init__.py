"""Streaming and incremental maintenance of the sales analyses.

``jobs`` keeps trend, headline and report tables current from a stream of order
lines; ``incremental`` merges delivered batches of order lines into the
published reports exactly once.
"""
