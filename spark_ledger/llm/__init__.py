"""Operators for preparing text corpora: filtering, deduplication, mixing, packing, archiving.

Each module holds one operator and the job that applies it to a folder of tables. Shared helpers:
``common`` (reading, written intermediate tables, word splitting), ``order`` (splitters and
running totals over orders too large for one task) and ``components`` (connected components).
"""
