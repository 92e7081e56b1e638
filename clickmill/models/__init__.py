"""Conversion models: gradient-boosted trees, gap imputation and small neural networks."""
