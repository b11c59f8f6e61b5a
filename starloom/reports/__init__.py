"""Reports on sales trends, customer behaviour and product performance."""
