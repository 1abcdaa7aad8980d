"""Models trained on archived trips.

Every model has parameters per route or run, so its size grows with the network. Models are therefore
stored as tables: fitted with aggregations, applied with joins, and never collected to the driver.
"""
