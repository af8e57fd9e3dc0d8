"""End-to-end jobs over the staging catalogue, each one lazy DataFrame plan."""
