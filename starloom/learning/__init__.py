"""Models trained on warehouse data, using MLlib or aggregates, and scored on the cluster."""
