"""Full loads of the bronze, silver and gold layers, the load log, and exports for downstream tools."""
