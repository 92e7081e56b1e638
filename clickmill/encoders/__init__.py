"""Encoders fitted on training data. Their fitted state is kept in distributed tables."""
