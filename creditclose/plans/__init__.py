"""Lazy DataFrame plans shared by the jobs: scope, reviews, snapshot, book and ledger."""
