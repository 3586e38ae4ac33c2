"""DataFrame operators: rosters, deal feeds, joins, roll-ups and pivots."""
