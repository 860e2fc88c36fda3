"""Reusable DataFrame operators: relational building blocks and the
skew-safe self-join (relational), grouped statistics and correlation (stats),
item similarity (similarity), splits (splits), graph search (graph) and
MLlib models (models)."""
