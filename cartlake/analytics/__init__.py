"""Reports on revenue, customers, sellers, products and logistics."""
