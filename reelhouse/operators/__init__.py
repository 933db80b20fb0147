"""Generic DataFrame operators: keyed history, merges, paging and document handling."""
