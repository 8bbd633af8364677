"""Table operators over the wide ledger and its derived tables."""
