"""Reports on feeds, pings and the path archive, implemented as DataFrame transformations."""
