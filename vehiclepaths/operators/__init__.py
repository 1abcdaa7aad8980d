"""Reusable DataFrame transformations.

Operators are stateless and write no output. Those that count keys or truncate lineage trigger
Spark jobs eagerly and use the shared workspace.
"""
