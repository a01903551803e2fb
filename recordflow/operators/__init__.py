"""DataFrame operators: queries, joins, ordering, changes, events, transactions."""
