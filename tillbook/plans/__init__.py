"""Table models of the warehouse, grouped by subject.

``ledger`` builds the sales ledger and fact; ``payments``, ``customers``,
``products``, ``stock``, ``stores``, ``calendar``, ``finance`` and ``views``
build the rest of the star schema on top of it; ``reports`` holds the
dashboard aggregates; ``loads`` the raw-layer load jobs; ``jobs`` wires each
model to the input tables of a data folder.
"""
