"""Models trained on sales data, each with a way to evaluate its quality."""
