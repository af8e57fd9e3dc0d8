"""Writers: bulk index actions, delivery in batches, JSON exports and the audit CSV."""
