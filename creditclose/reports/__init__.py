"""Credit reports on the reconciled loan book, and reports for prioritizing reviews."""
